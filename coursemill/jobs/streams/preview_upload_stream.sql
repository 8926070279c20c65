SELECT course_pos, count(*) AS n_previews, count(content) AS n_loaded,
    n_previews - n_loaded AS n_failed,
    coalesce(sum(octet_length(content)), 0)::BIGINT AS loaded_bytes
FROM (SELECT course_pos, preview.path FROM $entries) LEFT JOIN site_files USING (path)
WHERE $viewer = 'code'
GROUP BY course_pos
