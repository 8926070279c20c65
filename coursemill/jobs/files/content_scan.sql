SELECT * FROM $file_texts AS file
WHERE NOT contains(path, chr(0))
    AND list_filter(string_split(path, '/'), lambda name: name IN ('', '.', '..')
        OR strlen(name) > 255) = []
    AND NOT EXISTS (SELECT 1 FROM site_files AS other
        WHERE starts_with(other.path, file.path || '/'))
