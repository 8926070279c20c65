SELECT event_id, session_id, arg AS assignment_id, credited.event_id AS search_event_id,
    lower(trim(credited.text, $blanks)) AS term,
    epoch_us(ts) - epoch_us(credited.ts) AS delay_micros
FROM (
    SELECT *, if(ts <= search.ts + INTERVAL 30 SECOND, search, NULL) AS credited
    FROM (
        SELECT *, last_value(
            if(kind = 'search', {'event_id': event_id, 'ts': ts, 'text': coalesce(arg, '')}, NULL)
                IGNORE NULLS
        ) OVER (PARTITION BY session_id ORDER BY ts, event_id) AS search
        FROM $distinct_events WHERE session_id IS NOT NULL AND ts IS NOT NULL
    )
)
WHERE kind = 'select_assignment'
