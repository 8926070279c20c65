WITH run_groups AS (
    SELECT course_pos, assignment_pos, (generate_subscripts(run, 1) - 1)::INTEGER AS group_pos,
        unnest(run) AS item
    FROM $entries
)
SELECT course_pos, assignment_pos, group_pos, command_pos,
    coalesce(nullif(item.label, ''), '실행') AS label, command
FROM run_groups LEFT JOIN (
    SELECT * EXCLUDE (item), (generate_subscripts(item.commands, 1) - 1)::INTEGER AS command_pos,
        unnest(item.commands) AS command
    FROM run_groups
) USING (course_pos, assignment_pos, group_pos)
