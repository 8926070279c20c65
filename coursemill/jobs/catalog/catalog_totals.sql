SELECT count(*) AS n_courses, coalesce(sum(len(assignments)), 0)::BIGINT AS n_assignments,
    n_courses || '개 과목' AS courses_label, n_assignments || '개 과제' AS assignments_label
FROM courses
