SELECT course_pos, id AS course_id, coalesce(len(assignments), 0) AS n_assignments,
    coalesce(n_matches, 0) AS n_matches, first_match_pos,
    assignments[first_match_pos + 1].id AS first_match_id
FROM courses LEFT JOIN (
    SELECT course_pos, count(*) AS n_matches, min(assignment_pos) AS first_match_pos
    FROM (SELECT *, '실험' AS term FROM $entries)
    WHERE $is_match
    GROUP BY course_pos
) USING (course_pos)
