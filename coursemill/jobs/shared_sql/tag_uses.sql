-- One row per stored assignment tag that is not blank, with its normalised form.
SELECT course_pos, assignment_pos, spelling, lower(trim(spelling, $blanks)) AS tag
FROM (SELECT *, unnest(tags) AS spelling FROM $entries)
WHERE trim(spelling, $blanks) != ''
