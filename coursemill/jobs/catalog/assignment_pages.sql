SELECT course_pos, assignment_pos, title, coalesce(date, '') AS date,
    coalesce(summary, '') AS summary,
    coalesce(tags, []) AS tags,
    list_transform(list_transform(coalesce(files, []), lambda file: file.path), lambda path: $link)
        AS file_links,
    list_transform(coalesce(run, []), lambda item: coalesce(nullif(item.label, ''), '실행'))
        AS run_labels,
    flatten(list_transform(coalesce(run, []), lambda item: coalesce(item.commands, [])))
        AS commands,
    preview_type, preview_label, preview_link,
    coalesce(status, 'hidden') AS preview_status, text AS preview_text
FROM $entries JOIN $preview_resolve USING (course_pos, assignment_pos)
LEFT JOIN (SELECT * EXCLUDE (path, preview_type) FROM $preview_content)
    USING (course_pos, assignment_pos)
