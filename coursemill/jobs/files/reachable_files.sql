WITH RECURSIVE walks AS (
    SELECT path, []::VARCHAR[] AS trail,
        string_split(path, '/')[:-2] || string_split(pieces[place + 1], '/') AS rest
    FROM (
        SELECT path, string_split(text, '"') AS pieces, unnest(range(1, len(pieces) - 1)) AS place
        FROM $file_texts WHERE regexp_matches(lower(path), '\.html?$')
    )
    WHERE regexp_matches(pieces[place], '(href|src)=$')
    UNION ALL
    SELECT path, CASE rest[1] WHEN '.' THEN trail WHEN '..' THEN trail[:-2] ELSE trail
        || [rest[1]] END,
        rest[2:]
    FROM walks WHERE rest != [] AND NOT (rest[1] = '..' AND trail = [])
), links AS (
    SELECT DISTINCT path, array_to_string(trail, '/') AS target FROM walks WHERE rest = []
), reached(path, hops) USING KEY (path) AS (
    SELECT path, 0 FROM $named_files
    UNION ALL
    SELECT DISTINCT target, hops + 1 FROM reached JOIN links USING (path)
    WHERE target NOT IN (SELECT path FROM recurring.reached)
)
SELECT path, hops, octet_length(content) AS n_bytes FROM reached JOIN site_files USING (path)
