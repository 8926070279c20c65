SELECT course_pos, assignment_pos, title, coalesce(date, '') AS date,
    coalesce(summary, '') AS summary,
    coalesce(len(files), 0) > 0 AS has_files, coalesce(len(run), 0) > 0 AS has_run,
    is_shown AS has_preview
FROM $entries JOIN $preview_resolve USING (course_pos, assignment_pos)
