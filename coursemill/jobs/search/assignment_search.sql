SELECT course_pos, assignment_pos, assignment_id, title,
    coalesce(contains(texts[1], 'map'), false) AS in_title,
    coalesce(contains(texts[2], 'map'), false) AS in_summary,
    len(list_filter(texts[3:], lambda tag: contains(tag, 'map'))) > 0 AS in_tags
FROM $entries
WHERE in_title OR in_summary OR in_tags
