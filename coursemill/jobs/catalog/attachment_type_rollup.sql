SELECT ['code_viewer', 'code', 'viewer', 'all'][grouping(code, viewer) + 1] AS level, code, viewer,
    count(*) AS n_files, count(DISTINCT path) AS n_paths, count(DISTINCT course_pos) AS n_courses
FROM (SELECT *, coalesce($viewer, 'none') AS viewer FROM $attachments)
GROUP BY CUBE (code, viewer)
HAVING count(*) > 0
