SELECT * FROM (
    SELECT course_pos, NULL::INTEGER AS assignment_pos, unnest([
        if(id IS NULL, 'missing_id', NULL),
        if(code IS NULL, 'missing_code', NULL),
        if(name IS NULL, 'missing_name', NULL),
        if(summary IS NULL, 'missing_summary', NULL),
        if(assignments IS NULL, 'missing_assignments', NULL),
        if(id IS NOT NULL AND course_pos > min(course_pos) OVER (PARTITION BY id), 'shadowed_id',
            NULL),
        if(accent != '' AND NOT regexp_full_match(accent, '#?([[:xdigit:]]{3}|[[:xdigit:]]{6})'),
            'bad_accent', NULL)
    ]) AS rule
    FROM courses
    UNION ALL
    SELECT course_pos, assignment_pos, unnest([
        if(assignment_id IS NULL, 'missing_id', NULL),
        if(title IS NULL, 'missing_title', NULL),
        if(assignment_id IS NOT NULL
            AND assignment_pos > min(assignment_pos) OVER (PARTITION BY course_pos, assignment_id),
            'shadowed_id', NULL),
        if(preview IS NOT NULL AND preview.path IS NULL, 'missing_preview_path', NULL),
        if(len(list_filter(files, lambda file: file.path IS NULL)) > 0, 'missing_file_path', NULL)
    ])
    FROM $entries
)
WHERE rule IS NOT NULL
