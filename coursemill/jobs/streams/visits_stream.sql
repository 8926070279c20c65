SELECT session_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_events,
    count(*) FILTER (kind = 'select_course') AS n_course_clicks,
    count(*) FILTER (kind = 'search') AS n_searches
FROM (
    SELECT *, count(*) FILTER (is_return)
        OVER (PARTITION BY session_id ORDER BY ts, event_id) AS visit
    FROM (
        SELECT *, ts > lag(ts) OVER (PARTITION BY session_id ORDER BY ts,
            event_id) + INTERVAL 30 MINUTE
            AS is_return
        FROM $distinct_events WHERE session_id IS NOT NULL AND ts IS NOT NULL
    )
)
GROUP BY session_id, visit
