SELECT tag, first(spelling ORDER BY uses DESC, spelling) AS label,
    count(DISTINCT (course_pos, assignment_pos)) AS n_assignments,
    count(DISTINCT course_pos) AS n_courses, count(DISTINCT spelling) AS n_spellings
FROM (SELECT *, count(*) OVER (PARTITION BY spelling) AS uses FROM $tag_uses)
GROUP BY tag
