WITH accents AS (SELECT course_pos, accent_rgb AS rgb FROM $accent_resolve)
SELECT session_id, course_pos, term, stored_id, shown_pos, status,
    coalesce(
        last_value(rgb IGNORE NULLS) OVER (PARTITION BY session_id ORDER BY step),
        (SELECT rgb FROM accents ORDER BY course_pos LIMIT 1),
        '127, 240, 213'
    ) AS accent_rgb,
    step AS n_events
FROM $session_trace LEFT JOIN accents USING (course_pos)
QUALIFY step = max(step) OVER (PARTITION BY session_id)
