WITH screens AS (
    SELECT session_id, course_pos, shown_pos AS assignment_pos,
        epoch_us(lead(ts) OVER in_time) - epoch_us(ts) AS lasted,
        lag([course_pos, shown_pos]) OVER in_time IS DISTINCT
        FROM [course_pos, shown_pos] AS is_view
    FROM $session_trace JOIN $distinct_events USING (event_id, session_id)
    WINDOW in_time AS (PARTITION BY session_id ORDER BY step)
)
SELECT course_pos, assignment_pos, count(*) FILTER (is_view) AS n_views,
    count(DISTINCT session_id) AS n_sessions,
    coalesce(sum(lasted) FILTER (lasted <= 30 * 60 * 1000000), 0)::BIGINT AS dwell_micros
FROM $entries LEFT JOIN screens USING (course_pos, assignment_pos)
GROUP BY course_pos, assignment_pos
