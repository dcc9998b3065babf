-- uses: complete_runs, scanned_records, leaves
SELECT w.entity, sys_id, field_name, field_value, run_at AS last_seen_at,
       (SELECT min(run_at) FROM complete_runs c WHERE c.entity = w.entity AND c.run_at > w.run_at)
           AS deleted_at
FROM (
    SELECT *, record ->> 'sys_id' AS sys_id
    FROM scanned_records JOIN complete_runs USING (entity, run_at)
    WHERE feed = 'snapshot' AND json_type(record, '$.sys_id') = 'VARCHAR'
    QUALIFY row_number() OVER (
        PARTITION BY entity, sys_id ORDER BY run_at DESC, page_id DESC, position DESC
    ) = 1
) w JOIN leaves USING (page_id, position)
WHERE sys_id <> ''
