WITH marked AS (
    SELECT *,
        coalesce(lag(kind) OVER in_time = 'search'
            AND ts <= lag(ts) OVER in_time + INTERVAL 2 SECOND, false) AS continues,
        coalesce(lead(kind) OVER in_time = 'select_assignment'
            AND lead(ts) OVER in_time <= ts + INTERVAL 30 SECOND, false) AS is_clicked
    FROM $distinct_events
    WHERE session_id IS NOT NULL AND ts IS NOT NULL
    WINDOW in_time AS (PARTITION BY session_id ORDER BY ts, event_id)
)
SELECT last(event_id ORDER BY ts, event_id) AS event_id, session_id, min(ts) AS started_at,
    count(*) AS n_inputs, lower(trim(coalesce(last(arg ORDER BY ts, event_id), ''), $blanks))
        AS term,
    last(is_clicked ORDER BY ts, event_id) AS clicked
FROM (
    SELECT *, count(*) FILTER (NOT continues)
        OVER (PARTITION BY session_id ORDER BY ts, event_id) AS burst
    FROM marked WHERE kind = 'search'
)
GROUP BY session_id, burst
