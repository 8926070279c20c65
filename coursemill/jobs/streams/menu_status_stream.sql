SELECT course_pos, status, count(*) AS n_requests, sum(n_matches)::BIGINT AS total_matches
FROM $search_requests_serve
GROUP BY course_pos, status
