WITH offers AS (
    SELECT event_id, term != '' AS filtered, assignment_id = arg AS has_id,
        row_number() OVER (PARTITION BY event_id ORDER BY assignment_pos)::INTEGER AS rank
    FROM $session_trace JOIN $distinct_events USING (event_id) JOIN $entries USING (course_pos)
    WHERE kind = 'select_assignment' AND NOT ignored AND $is_match
)
SELECT filtered, rank, count(*) AS n_offered, count(*) FILTER (rank = clicked) AS n_clicked,
    n_clicked / n_offered AS click_rate
FROM (SELECT *, min(rank) FILTER (has_id) OVER (PARTITION BY event_id) AS clicked FROM offers)
GROUP BY filtered, rank
