SELECT course_pos, (count(*) FILTER (status = 'upsert') OVER in_time)::INTEGER AS version, edit_id,
    committed_at AS valid_from, lead(committed_at) OVER in_time AS valid_to,
    lead(committed_at) OVER in_time IS NULL AS is_current,
    id AS course_id, name, coalesce(len(assignments), 0) AS n_assignments
FROM $course_versions
WINDOW in_time AS (PARTITION BY course_pos ORDER BY committed_at NULLS FIRST, edit_id)
QUALIFY status = 'upsert'
