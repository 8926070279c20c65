-- One row per assignment, with the lower-cased texts that a search looks at.
SELECT
    course_pos, course_id, code, assignment_pos::INTEGER AS assignment_pos,
    entry.id AS assignment_id, entry.title, entry.date, entry.summary, entry.tags,
    entry.preview, entry.run, entry.files,
    list_transform([entry.title, entry.summary] || coalesce(entry.tags, []),
        lambda text: lower(text))
        AS texts
FROM (
    SELECT course_pos, id AS course_id, code,
        generate_subscripts(assignments, 1) - 1 AS assignment_pos, unnest(assignments) AS entry
    FROM courses
)
