-- Requests with their course resolved and their term normalised.
SELECT request_id, course_pos, lower(trim(coalesce(term, ''), $blanks)) AS term,
    assignment_id AS selected_id
FROM menu_requests JOIN $course_lookup USING (request_id)
