WITH classified AS (
    SELECT *, max([epoch_us(ts), event_id])
        OVER (PARTITION BY session_id ORDER BY received_at, event_id)
        > [epoch_us(ts), event_id] AS is_late
    FROM (SELECT DISTINCT * FROM interactions)
    WHERE session_id IS NOT NULL AND ts IS NOT NULL
        AND kind IN ('select_course', 'search', 'select_assignment')
)
SELECT *
FROM (WITH interactions AS (FROM classified WHERE NOT is_late) FROM $session_replay)
JOIN (SELECT session_id, count(*) FILTER (is_late) AS n_late FROM classified GROUP BY ALL)
    USING (session_id)
