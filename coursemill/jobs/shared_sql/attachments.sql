-- One row per attachment.
SELECT course_pos, code, assignment_pos, file_pos::INTEGER AS file_pos, file.label, file.path
FROM (
    SELECT *, generate_subscripts(files, 1) - 1 AS file_pos, unnest(files) AS file FROM $entries
)
