-- The stored courses, then every accepted edit.
SELECT *, 'upsert' AS status FROM courses
UNION ALL BY NAME
SELECT course_pos, course.*, status, edit_id, committed_at FROM $parsed_edits
WHERE status IN ('upsert', 'delete')
