SELECT course_pos, assignment_pos, course_id, assignment_id, title, date, summary FROM $entries
