WITH RECURSIVE boxes AS (
    SELECT event_id, session_id, kind, arg, row_number() OVER so_far AS step,
        coalesce(
            last_value(if(kind = 'select_course', opened_pos, NULL) IGNORE NULLS) OVER so_far,
            (SELECT min(course_pos) FROM courses)
        ) AS course_pos,
        coalesce(last_value(
            CASE kind WHEN 'select_course' THEN '' WHEN 'search'
                THEN trim(coalesce(arg, ''), $blanks) END
            IGNORE NULLS
        ) OVER so_far, '') AS term
    FROM $distinct_events
    WHERE session_id IS NOT NULL AND ts IS NOT NULL
        AND kind IN ('select_course', 'search', 'select_assignment')
    WINDOW so_far AS (PARTITION BY session_id ORDER BY ts, event_id)
), menus AS MATERIALIZED (
    SELECT boxes.*, coalesce(ids, []) AS ids, positions
    FROM boxes LEFT JOIN (
        SELECT event_id, list(assignment_id ORDER BY assignment_pos) AS ids,
            list(assignment_pos ORDER BY assignment_pos) AS positions
        FROM boxes JOIN $entries USING (course_pos)
        WHERE $is_match
        GROUP BY event_id
    ) USING (event_id)
), selections AS (
    SELECT DISTINCT session_id, 0::BIGINT AS step,
        (SELECT assignments[1].id FROM courses ORDER BY course_pos LIMIT 1) AS stored_id
    FROM menus
    UNION
    SELECT session_id, step, ids[1] FROM menus WHERE kind = 'select_course'
    UNION ALL
    SELECT menus.session_id, menus.step, CASE
        WHEN kind = 'select_assignment' THEN if(list_contains(ids, arg), arg, stored_id)
        WHEN ids = [] OR list_contains(ids, stored_id) THEN stored_id
        ELSE ids[1]
    END
    FROM selections JOIN menus ON menus.session_id = selections.session_id
        AND menus.step = selections.step + 1
    WHERE kind != 'select_course'
)
SELECT event_id, session_id, step, course_pos, term, stored_id,
    positions[if(list_contains(ids, stored_id), list_position(ids, stored_id), 1)] AS shown_pos,
    CASE WHEN len(ids) > 0 THEN 'ok' WHEN term != '' THEN 'no_results'
        ELSE 'no_assignments' END AS status,
    len(ids) AS n_matches,
    kind = 'select_assignment' AND NOT coalesce(list_contains(ids, arg), false) AS ignored
FROM menus JOIN selections USING (session_id, step)
