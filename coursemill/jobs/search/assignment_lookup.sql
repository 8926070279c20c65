SELECT request_id, asked.course_pos, count(entry.assignment_pos) > 0 AS in_course,
    count(entry.assignment_pos) FILTER ($is_match) > 0 AS found,
    min(entry.assignment_pos) FILTER ($is_match) AS assignment_pos,
    first(entry.title ORDER BY entry.assignment_pos) FILTER ($is_match) AS title
FROM $asked AS asked
LEFT JOIN $entries AS entry ON entry.course_pos = asked.course_pos AND assignment_id = selected_id
GROUP BY request_id, asked.course_pos
