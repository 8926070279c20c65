-- Each file's text. Invalid content is cut into longest possible UTF-8 sequences, decoded apart.
SELECT path, octet_length(content) AS n_bytes,
    regexp_replace(coalesce(try(decode(content)), array_to_string(list_transform(
        regexp_extract_all(hex(content),
            '(?:[0-7].)+|(?:C[2-9A-F]|D.)[89AB].'
            || '|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?'
            || '|(?:F0[9AB].|F48.|F[123][89AB].)(?:[89AB].){0,2}|..'),
        lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))
    ), '')), '^\x{FEFF}', '') AS text,
    try(decode(content)) IS NOT NULL AS valid_utf8
FROM site_files
