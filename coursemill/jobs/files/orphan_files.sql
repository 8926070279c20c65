SELECT path, octet_length(content) AS n_bytes,
    lower(nfc_normalize(path)) IN (SELECT lower(nfc_normalize(path)) FROM $references
        WHERE path != '')
        AS near_miss
FROM site_files ANTI JOIN $named_files USING (path)
