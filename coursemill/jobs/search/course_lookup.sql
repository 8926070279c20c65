SELECT request_id, named IS NOT NULL AS found, course_pos, id AS resolved_id, code, name
FROM (
    SELECT request_id, (SELECT min(course_pos) FROM courses WHERE id = course_id) AS named,
        (SELECT min(course_pos) FROM courses) AS first_pos
    FROM menu_requests
)
LEFT JOIN courses ON course_pos = coalesce(named, first_pos)
