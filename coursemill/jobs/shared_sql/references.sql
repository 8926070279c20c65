-- One row per attachment and per preview.
SELECT course_pos, assignment_pos, 'file' AS source, file_pos, path FROM $attachments
UNION ALL
SELECT course_pos, assignment_pos, 'preview', 0, preview.path FROM $entries
WHERE preview IS NOT NULL
