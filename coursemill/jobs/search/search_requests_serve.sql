WITH shown AS (
    SELECT request_id, assignment_pos, menu.assignment_id, title,
        count(*) OVER (PARTITION BY request_id) AS n
    FROM $selection_resolve AS menu JOIN $entries USING (course_pos, assignment_pos)
    QUALIFY is_shown
)
SELECT request_id, course_pos, term, coalesce(n, 0) AS n_matches,
    CASE WHEN n > 0 THEN 'ok' WHEN term != '' THEN 'no_results' ELSE 'no_assignments' END AS status,
    assignment_pos AS shown_pos, assignment_id AS shown_id, title AS shown_title,
    CASE WHEN n > 0 THEN assignment_id ELSE selected_id END AS stored_id
FROM $asked LEFT JOIN shown USING (request_id)
