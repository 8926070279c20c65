WITH merged AS (FROM $merged_courses),
sides AS (
    SELECT * FROM (
        SELECT false AS is_new, * FROM $entries
        UNION ALL
        SELECT true, * FROM (WITH courses AS (FROM merged) FROM $entries)
    )
    WHERE assignment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY is_new, course_pos, assignment_id
        ORDER BY assignment_pos) = 1
), compared AS (
    SELECT course_pos, assignment_id, a.assignment_pos AS old_pos, b.assignment_pos AS new_pos,
        concat_ws(',',
            if(a.title IS DISTINCT FROM b.title, 'title', NULL),
            if(a.date IS DISTINCT FROM b.date, 'date', NULL),
            if(a.summary IS DISTINCT FROM b.summary, 'summary', NULL),
            if(a.tags IS DISTINCT FROM b.tags, 'tags', NULL),
            if(a.preview IS DISTINCT FROM b.preview, 'preview', NULL),
            if(a.run IS DISTINCT FROM b.run, 'run', NULL),
            if(a.files IS DISTINCT FROM b.files, 'files', NULL)
        ) AS differing
    FROM (FROM sides WHERE NOT is_new) AS a
    FULL JOIN (FROM sides WHERE is_new) AS b USING (course_pos, assignment_id)
)
SELECT course_pos, assignment_id,
    CASE
        WHEN old_pos IS NULL THEN 'added'
        WHEN new_pos IS NULL THEN 'removed'
        WHEN differing != '' THEN 'changed'
        WHEN old_pos != new_pos THEN 'moved'
    END AS change,
    old_pos, new_pos, if(change = 'changed', differing, NULL) AS changed_fields
FROM compared
WHERE change IS NOT NULL
