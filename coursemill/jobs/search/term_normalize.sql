SELECT request_id, trim(coalesce(term, ''), $blanks) AS trimmed, lower(trimmed) AS normalized,
    trimmed = '' AS is_empty
FROM menu_requests
