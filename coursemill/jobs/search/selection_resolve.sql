SELECT request_id, assignment_pos, course_pos,
    (row_number() OVER (PARTITION BY request_id ORDER BY assignment_pos) - 1)::INTEGER AS menu_pos,
    assignment_id,
    row_number() OVER preferred = 1 AS is_shown,
    row_number() OVER preferred = 1
        OR coalesce(assignment_id = first_value(assignment_id) OVER preferred, false) AS is_active
FROM $asked JOIN $entries USING (course_pos)
WHERE $is_match
WINDOW preferred AS (
    PARTITION BY request_id ORDER BY coalesce(assignment_id = selected_id, false) DESC,
    assignment_pos
)
