SELECT course_pos, id AS course_id, assignments[1].id AS assignment_id,
    course_pos = (SELECT min(course_pos) FROM courses) AS is_landing
FROM courses
