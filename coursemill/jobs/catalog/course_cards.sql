SELECT course_pos, id AS course_id, code, name, summary,
    coalesce(len(assignments), 0) AS n_assignments, '과제 ' || n_assignments || '개' AS count_label,
    coalesce(id = (SELECT id FROM courses ORDER BY course_pos LIMIT 1), false) AS is_active
FROM courses
