-- Each edit once, with its status and typed course. Does not cover repeated field names.
WITH checked AS (
    SELECT DISTINCT *,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(body, '"(?:[^"\\]|\\.)*"|true|false|null', '0', 'g'), ',\s*[\]}]|[NnIi]'
        ) THEN body END AS document
    FROM course_edits
), typed AS (
    SELECT *,
        json_transform(document, '{
            "id": "VARCHAR", "code": "VARCHAR", "name": "VARCHAR", "summary": "VARCHAR",
            "accent": "VARCHAR", "tags": ["VARCHAR"],
            "assignments": [{
                "id": "VARCHAR", "title": "VARCHAR", "date": "VARCHAR", "summary": "VARCHAR",
                "tags": ["VARCHAR"], "preview": {"label": "VARCHAR", "path": "VARCHAR"},
                "run": [{"label": "VARCHAR", "commands": ["VARCHAR"]}],
                "files": [{"label": "VARCHAR", "path": "VARCHAR"}]
            }]
        }') AS course,
        edit_id IN (
            SELECT edit_id FROM checked, json_tree(document)
            WHERE type NOT IN ('NULL', 'ARRAY') AND regexp_full_match(fullkey,
                    '\$\.(tags|assignments(\[\d+\]\.(tags|files|run(\[\d+\]\.commands)?))?)')
                OR type NOT IN ('NULL', 'OBJECT') AND regexp_full_match(fullkey,
                    '\$\.assignments\[\d+\](\.preview|\.(run|files)\[\d+\])?')
        ) AS has_wrong_kind
    FROM checked
)
SELECT edit_id, committed_at, course_pos, course,
    CASE
        WHEN op = 'delete' THEN 'delete'
        WHEN op IS DISTINCT FROM 'upsert' THEN 'bad_op'
        WHEN document IS NULL OR has_wrong_kind THEN 'malformed'
        WHEN course.id IS NULL OR course.code IS NULL OR course.name IS NULL
            OR course.summary IS NULL OR course.assignments IS NULL THEN 'incomplete'
        ELSE 'upsert'
    END AS status
FROM typed
