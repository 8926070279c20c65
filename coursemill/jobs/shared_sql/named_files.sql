-- Stored files that the catalog names, directly or through a folder.
SELECT path FROM site_files AS stored
WHERE EXISTS (
    SELECT 1 FROM $references AS named
    WHERE named.path != '' AND starts_with(stored.path || '/', named.path || '/')
)
