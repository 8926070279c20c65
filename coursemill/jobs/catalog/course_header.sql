SELECT course_pos, tag_pos, id AS course_id, '과목 ' || code AS code_label, name, summary, tag
FROM courses LEFT JOIN (
    SELECT course_pos, (generate_subscripts(tags, 1) - 1)::INTEGER AS tag_pos, unnest(tags) AS tag
    FROM courses
) USING (course_pos)
