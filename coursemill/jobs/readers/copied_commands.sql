WITH screens AS (
    SELECT session_id, kind, arg, coalesce(
        last_value(if(step IS NULL, NULL, [course_pos, shown_pos]) IGNORE NULLS)
            OVER (PARTITION BY session_id ORDER BY ts, event_id),
        [(SELECT min(course_pos) FROM courses), 0]
    ) AS shown
    FROM $distinct_events LEFT JOIN $session_trace USING (event_id, session_id)
    WHERE session_id IS NOT NULL AND ts IS NOT NULL
)
SELECT course_pos, assignment_pos, command, count(*) AS n_copies,
    count(DISTINCT session_id) AS n_sessions
FROM screens JOIN (SELECT DISTINCT course_pos, assignment_pos, command FROM $run_commands)
    ON course_pos = shown[1] AND assignment_pos = shown[2] AND command = arg
WHERE kind = 'copy_command' AND arg != ''
GROUP BY course_pos, assignment_pos, command
