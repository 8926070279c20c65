SELECT date_trunc('hour', ts) AS hour_start, opened_pos AS course_pos, count(*) AS n_clicks,
    count(*) FILTER (NOT found) AS n_fallback
FROM $distinct_events
WHERE kind = 'select_course' AND ts IS NOT NULL
GROUP BY hour_start, course_pos
