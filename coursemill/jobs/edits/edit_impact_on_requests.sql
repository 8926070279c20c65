WITH merged AS (FROM $merged_courses)
SELECT request_id, a.course_pos AS old_course_pos, b.course_pos AS new_course_pos,
    a.status AS old_status, b.status AS new_status,
    a.shown_id AS old_shown_id, b.shown_id AS new_shown_id
FROM $search_requests_serve AS a
JOIN (WITH courses AS (FROM merged) FROM $search_requests_serve) AS b USING (request_id)
WHERE a.course_pos IS DISTINCT FROM b.course_pos OR a.status != b.status
    OR a.shown_id IS DISTINCT FROM b.shown_id
