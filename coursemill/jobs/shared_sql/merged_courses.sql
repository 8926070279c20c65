-- The catalog after all edits.
SELECT * FROM $course_versions
QUALIFY status = 'upsert' AND 1 = row_number() OVER (
    PARTITION BY course_pos ORDER BY committed_at DESC NULLS LAST, edit_id DESC
)
