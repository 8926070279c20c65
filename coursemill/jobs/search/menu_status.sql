SELECT request_id, course_pos, n_matches, status FROM $search_requests_serve
