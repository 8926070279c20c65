-- A stay is spelt as one letter per event, and each stage is a pattern over that word.
SELECT course_pos, count(*) AS n_stays, count(*) FILTER (story LIKE '%s%') AS n_searched,
    count(*) FILTER (story LIKE '%s%p%') AS n_picked,
    count(*) FILTER (story LIKE '%s%p%u%') AS n_used
FROM (
    SELECT first(opened_pos ORDER BY ts, event_id) AS course_pos, string_agg(CASE
        WHEN kind = 'search' AND trim(arg, $blanks) != '' THEN 's'
        WHEN kind = 'select_assignment' THEN 'p'
        WHEN kind IN ('open_file', 'copy_command') THEN 'u'
        ELSE '-'
    END, '' ORDER BY ts, event_id) AS story
    FROM (
        SELECT *, count(*) FILTER (kind = 'select_course')
            OVER (PARTITION BY session_id ORDER BY ts, event_id) AS stay
        FROM $distinct_events WHERE session_id IS NOT NULL AND ts IS NOT NULL
    )
    WHERE stay > 0
    GROUP BY session_id, stay
)
GROUP BY course_pos
