SELECT course_pos, assignment_pos, field,
    regexp_matches(value, '<[[:alpha:]/!?]') AS has_tag,
    regexp_matches(value, '&#?[[:alnum:]]+;') AS has_entity,
    value.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;') AS escaped
FROM (
    SELECT course_pos, NULL::INTEGER AS assignment_pos,
        unnest(['course_code', 'course_name', 'course_summary']) AS field,
        unnest([code, name, summary]) AS value
    FROM courses
    UNION ALL
    SELECT course_pos, assignment_pos, unnest(['assignment_title', 'assignment_summary']),
        unnest([title, summary])
    FROM $entries
)
WHERE has_tag OR has_entity
