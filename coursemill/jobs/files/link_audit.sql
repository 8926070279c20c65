WITH probed AS (
    SELECT *,
        EXISTS (SELECT 1 FROM site_files AS stored
            WHERE starts_with(stored.path, named.path || '/'))
            AS is_folder,
        (SELECT min(path) FROM site_files AS stored
            WHERE nfc_normalize(stored.path) = nfc_normalize(named.path)) AS same_form,
        (SELECT min(path) FROM site_files AS stored
            WHERE lower(nfc_normalize(stored.path)) = lower(nfc_normalize(named.path)))
                AS same_letters
    FROM $references AS named
), classified AS (
    SELECT *, CASE
        WHEN coalesce(path, '') = '' THEN 'no_path'
        WHEN regexp_matches(path, '^https?://') THEN 'external'
        WHEN path IN (SELECT path FROM site_files) THEN 'ok'
        WHEN is_folder THEN 'folder'
        WHEN same_form IS NOT NULL THEN 'form_mismatch'
        WHEN same_letters IS NOT NULL THEN 'case_mismatch'
        ELSE 'missing'
    END AS status
    FROM probed
)
SELECT course_pos, assignment_pos, source, file_pos, path, status,
    CASE status WHEN 'form_mismatch' THEN same_form WHEN 'case_mismatch' THEN same_letters END
        AS suggestion,
    coalesce(contains(path, '#') OR contains(path, '?'), false) AS link_cut
FROM classified
