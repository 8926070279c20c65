SELECT course_pos, assignment_pos, (generate_subscripts(tags, 1) - 1)::INTEGER AS tag_pos,
    assignment_id, unnest(tags) AS tag
FROM $entries
