SELECT event_id, coalesce(course_id = arg, false) AS found, course_pos, edit_id, n_assignments
FROM (SELECT DISTINCT * FROM interactions WHERE kind = 'select_course' AND ts IS NOT NULL)
LEFT JOIN $course_history
    ON coalesce(valid_from, '-infinity') <= ts AND ts < coalesce(valid_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY found DESC, course_pos) = 1
