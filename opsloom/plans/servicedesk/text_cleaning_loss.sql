-- One blank record is added, so that every field has a row even if there are no records.
WITH fields AS (
    UNPIVOT (
        SELECT coalesce(COLUMNS(* EXCLUDE (delivery_id, polled_at, sys_id))['value'], '')
        FROM (FROM task_records UNION ALL BY NAME SELECT NULL AS delivery_id)
    ) ON COLUMNS(*) INTO NAME field_name VALUE raw
), cleaned AS (
    SELECT *,
           regexp_matches(field_name, '^description|comments|notes|history') AS is_long,
           left(raw, if(is_long, 3000, 190)) AS cut,
           regexp_replace(cut, '[^\x20-\x7F]', '', 'g') AS kept
    FROM fields
)
SELECT field_name, count(*) FILTER (raw <> '') AS filled, count(*) FILTER (cut <> raw) AS truncated,
       count(*) FILTER (kept <> cut) AS stripped,
       count(*) FILTER (raw <> '' AND kept = '') AS emptied,
       sum(length(raw) - length(kept))::BIGINT AS characters_lost
FROM cleaned
GROUP BY field_name
