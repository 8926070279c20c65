WITH failed AS (
    SELECT course_pos, term, count(*) AS n_requests FROM $search_requests_serve
    WHERE status = 'no_results'
    GROUP BY ALL
), words AS (
    SELECT course_pos, hint, count(DISTINCT assignment_pos) AS n_assignments
    FROM (
        SELECT *, unnest(string_split(text, ' ')) AS hint
        FROM (SELECT *, unnest(texts) AS text FROM $entries)
    )
    WHERE hint != ''
    GROUP BY ALL
)
SELECT course_pos, term, n_requests, hint, n_assignments
FROM failed JOIN words USING (course_pos)
WHERE abs(length(term) - length(hint)) <= 1 AND term != hint AND len(list_filter(
    range(length(hint) + 1),
    lambda same: term[:same] = hint[:same] AND (
        term[same + 2:] IN (hint[same + 1:], hint[same + 2:]) OR term[same + 1:] = hint[same + 2:]
    )
)) > 0
QUALIFY row_number() OVER (PARTITION BY course_pos, term ORDER BY n_assignments DESC, hint) = 1
