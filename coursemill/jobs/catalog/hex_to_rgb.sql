WITH paired AS (
    SELECT course_pos, accent, regexp_replace(accent, '#', '') AS digits,
        CASE length(digits)
            WHEN 3 THEN [repeat(digits[1], 2), repeat(digits[2], 2), repeat(digits[3], 2)]
            WHEN 6 THEN [digits[1:2], digits[3:4], digits[5:6]]
        END AS pairs
    FROM courses
), decoded AS (
    SELECT *, list_transform(pairs, lambda pair: CASE
        WHEN lower(pair) = '0x' THEN NULL
        WHEN pair[1] = '-' THEN -try_cast('0x'
            || regexp_extract(pair[2], '^[[:xdigit:]]') AS INTEGER)
        WHEN contains($blanks || '+', pair[1])
            THEN try_cast('0x' || regexp_extract(pair[2], '^[[:xdigit:]]') AS INTEGER)
        ELSE try_cast('0x' || regexp_extract(pair, '^[[:xdigit:]]+') AS INTEGER)
    END) AS channels
    FROM paired
)
SELECT course_pos, accent, channels[1] AS r, channels[2] AS g, channels[3] AS b FROM decoded
