SELECT edit_id, status, loaded.id AS course_id, loaded.code, loaded.name,
    len(loaded.assignments) AS n_assignments,
    len(flatten(list_transform(loaded.assignments, lambda entry: coalesce(entry.files, []))))
        AS n_files
FROM (SELECT *, CASE WHEN status = 'upsert' THEN course END AS loaded FROM $parsed_edits)
