SELECT totals.*, course_pos, id AS course_id, name, '과목 ' || code AS code_label,
    coalesce(nullif(accent, ''), '#7ff0d5') AS accent,
    CASE WHEN len(assignments) > 0 THEN 'ok' WHEN course_pos IS NOT NULL THEN 'no_assignments' END
        AS status,
    assignments[1].id AS assignment_id, assignments[1].title AS title
FROM $catalog_totals AS totals
LEFT JOIN (SELECT * FROM courses ORDER BY course_pos LIMIT 1) ON true
