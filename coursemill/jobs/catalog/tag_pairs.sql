WITH tagged AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS n
    FROM (SELECT DISTINCT course_pos, assignment_pos, tag FROM $tag_uses)
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT (course_pos, assignment_pos)) FROM tagged) / (a.n * b.n)
        AS lift
FROM tagged AS a JOIN tagged AS b USING (course_pos, assignment_pos)
WHERE a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n
