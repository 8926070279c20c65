SELECT course_pos, typed,
    row_number() OVER (PARTITION BY course_pos, typed ORDER BY count(*) DESC, term)::INTEGER
        AS rank,
    term, count(*) AS n_requests
FROM (
    SELECT *, left(term, unnest(range(length(term))) + 1) AS typed
    FROM $search_requests_serve WHERE status = 'ok'
)
GROUP BY course_pos, typed, term
QUALIFY rank <= 3
