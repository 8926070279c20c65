SELECT course_pos, assignment_pos, file_pos, file_pos IS NOT NULL AS has_file, label, path,
    $link AS link
FROM $entries LEFT JOIN $attachments USING (course_pos, assignment_pos)
