-- uses: page_records
-- The non-empty flat fields of every snapshot record.
WITH RECURSIVE nodes AS (
    SELECT page_id, position, entity, NULL::VARCHAR AS field_name, record AS node
    FROM page_records
    WHERE feed = 'snapshot'
    UNION ALL
    SELECT page_id, position, entity, concat_ws('_', field_name, unnest(json_keys(node))),
           unnest(json_extract(node, '$.*'))
    FROM nodes
    WHERE json_type(node) = 'OBJECT'
)
SELECT * EXCLUDE (node), json_type(node) AS kind, (node ->> '$') AS field_value
FROM nodes
WHERE field_name IS NOT NULL AND kind <> 'OBJECT' AND field_value <> ''
