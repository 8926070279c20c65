SELECT course_pos, id AS course_id, code, name, accent,
    list_transform(coalesce(assignments, []), lambda entry: entry.id) AS assignment_ids, edit_id
FROM $merged_courses
