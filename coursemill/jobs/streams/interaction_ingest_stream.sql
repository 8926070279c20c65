SELECT received_at::DATE AS received_day,
    CASE
        WHEN session_id IS NULL THEN 'no_session'
        WHEN ts IS NULL THEN 'no_time'
        WHEN kind IN ('select_course', 'select_assignment', 'search', 'open_file', 'copy_command')
            THEN 'accepted'
        ELSE 'bad_kind'
    END AS outcome,
    count(*) AS n_events, count(*) FILTER (received_at > ts + INTERVAL 60 SECOND) AS n_delayed
FROM (SELECT DISTINCT * FROM interactions)
GROUP BY received_day, outcome
