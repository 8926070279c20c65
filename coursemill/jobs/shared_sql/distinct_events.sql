-- Each event once, with the course that its argument would open.
SELECT events.*, named.course_pos IS NOT NULL AS found,
    coalesce(named.course_pos, (SELECT min(course_pos) FROM courses)) AS opened_pos
FROM (SELECT DISTINCT * FROM interactions) AS events
LEFT JOIN (SELECT id, min(course_pos) AS course_pos FROM courses GROUP BY id) AS named ON id = arg
