SELECT card.course_pos, page.course_pos AS opened_pos,
    card.course_pos = (SELECT min(course_pos) FROM courses) AS is_landing,
    '과목 ' || code AS code_label, name, summary, coalesce(nullif(accent, ''), '#7ff0d5') AS accent,
    list_transform(coalesce(assignments, []), lambda entry: entry.title) AS menu,
    CASE WHEN len(assignments) > 0 THEN 'ok' ELSE 'no_assignments' END AS status,
    assignments[1].id AS assignment_id
FROM (
    SELECT course_pos, CASE
        WHEN id IS NULL THEN min(course_pos) OVER () ELSE min(course_pos) OVER (PARTITION BY id)
    END AS opens
    FROM courses
) AS card
JOIN courses AS page ON page.course_pos = card.opens
