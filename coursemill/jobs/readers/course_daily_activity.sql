SELECT *,
    sum(n_clicks) OVER (PARTITION BY course_pos ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)::BIGINT
        AS clicks_7d,
    rank() OVER (PARTITION BY day ORDER BY n_clicks DESC) AS day_rank
FROM (
    SELECT opened_pos AS course_pos, ts::DATE AS day, count(*) AS n_clicks,
        count(DISTINCT session_id) AS n_sessions
    FROM $distinct_events WHERE kind = 'select_course' AND ts IS NOT NULL
    GROUP BY ALL
)
