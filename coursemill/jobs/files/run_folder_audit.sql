SELECT *, CASE
    WHEN EXISTS (SELECT 1 FROM site_files WHERE starts_with(path, target || '/')) THEN 'ok'
    WHEN EXISTS (
        SELECT 1 FROM site_files WHERE starts_with(nfc_normalize(path), nfc_normalize(target)
            || '/')
    ) THEN 'form_mismatch'
    ELSE 'missing'
END AS status
FROM (
    SELECT course_pos, assignment_pos, group_pos, command_pos,
        rtrim(regexp_replace(trim(command[4:], ' '), '^"(.*)"$', '\1', 's'), '/') AS target
    FROM $run_commands
    WHERE starts_with(command, 'cd ')
)
