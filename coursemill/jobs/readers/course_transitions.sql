SELECT from_pos, to_pos, count(*) AS n_moves, count(DISTINCT session_id) AS n_sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_pos) AS share
FROM (
    SELECT session_id, opened_pos AS to_pos,
        lag(opened_pos) OVER (PARTITION BY session_id ORDER BY ts, event_id) AS from_pos
    FROM $distinct_events WHERE kind = 'select_course' AND session_id IS NOT NULL AND ts IS NOT NULL
)
WHERE from_pos IS NOT NULL
GROUP BY from_pos, to_pos
