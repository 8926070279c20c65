SELECT arg AS link, path, count(*) AS n_opens, count(DISTINCT session_id) AS n_sessions,
    coalesce(sum(size), 0)::BIGINT AS bytes_served
FROM $distinct_events
LEFT JOIN (SELECT path, $link AS encoded, octet_length(content) AS size FROM site_files)
    ON encoded = arg
WHERE kind = 'open_file' AND arg IS NOT NULL
GROUP BY arg, path
