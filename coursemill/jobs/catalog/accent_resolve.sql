WITH defaulted AS (
    SELECT course_pos, coalesce(nullif(accent, ''), '#7ff0d5') AS accent FROM courses
)
SELECT *, CASE WHEN length(regexp_replace(accent, '#', '')) IN (3, 6) THEN concat_ws(', ',
    coalesce(r::VARCHAR, 'NaN'), coalesce(g::VARCHAR, 'NaN'), coalesce(b::VARCHAR, 'NaN')
) END AS accent_rgb
FROM (WITH courses AS (FROM defaulted) FROM $hex_to_rgb)
