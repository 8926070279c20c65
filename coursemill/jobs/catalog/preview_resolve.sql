SELECT course_pos, assignment_pos, $viewer IS NOT NULL AS is_shown, $viewer AS preview_type,
    CASE WHEN is_shown THEN coalesce(nullif(preview.label, ''), path) END AS preview_label,
    CASE WHEN is_shown THEN $link END AS preview_link
FROM (SELECT *, preview.path FROM $entries)
