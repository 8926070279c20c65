WITH RECURSIVE links AS (
    SELECT DISTINCT a.course_pos AS source, b.course_pos AS target
    FROM $attachments AS a JOIN $attachments AS b USING (path)
    WHERE path != ''
), reached AS (
    SELECT course_pos, course_pos AS relative FROM courses
    UNION
    SELECT course_pos, target FROM reached JOIN links ON source = relative
)
SELECT course_pos, min(relative) AS family_pos, count(*) AS family_size FROM reached
GROUP BY course_pos
