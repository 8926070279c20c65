SELECT course_pos,
    row_number() OVER (PARTITION BY course_pos ORDER BY count(*) DESC, term)::INTEGER AS rank,
    term, count(*) AS n_requests, count(*) / total AS share
FROM (SELECT *, count(*) OVER (PARTITION BY course_pos) AS total FROM $search_requests_serve)
WHERE status = 'no_results'
GROUP BY course_pos, term, total
QUALIFY rank <= 5
