SELECT course_pos, (generate_subscripts(assignments, 1) - 1)::INTEGER AS assignment_pos,
    id AS course_id,
    unnest(assignments).id AS assignment_id, unnest(assignments).title AS title, edit_id
FROM $merged_courses
