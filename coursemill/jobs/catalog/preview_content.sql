SELECT course_pos, assignment_pos, preview.path AS path, preview_type,
    CASE
        WHEN preview_type = 'iframe' THEN 'not_loaded'
        WHEN stored.path IS NULL THEN 'load_failed'
        ELSE 'ok'
    END AS status,
    CASE WHEN preview_type = 'code' THEN stored.text END AS text
FROM $entries JOIN $preview_resolve USING (course_pos, assignment_pos)
LEFT JOIN $file_texts AS stored ON stored.path = preview.path
WHERE is_shown
