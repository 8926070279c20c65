WITH terms AS (
    SELECT term, count(*) AS n_requests FROM $asked WHERE term != '' GROUP BY term
), matches AS (
    SELECT DISTINCT term, course_pos, assignment_pos
    FROM terms JOIN (SELECT *, unnest(texts) AS text FROM $entries) ON contains(text, term)
)
SELECT term, n_requests, count(course_pos) AS n_matches, count(DISTINCT course_pos) AS n_courses,
    min(course_pos) AS first_course_pos,
    first(assignment_pos ORDER BY course_pos, assignment_pos) AS first_assignment_pos
FROM terms LEFT JOIN matches USING (term)
GROUP BY term, n_requests
