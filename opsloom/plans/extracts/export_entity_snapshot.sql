-- uses: complete_runs, local_date_parts, scanned_records, leaves
WITH published AS (
    SELECT snapshot_path, entity, max(run_at) AS run_at
    FROM complete_runs JOIN api_pages USING (entity, run_at)
    JOIN local_date_parts USING (page_id, run_at)
    GROUP BY 1, 2
)
SELECT snapshot_path, nullif(record ->> 'sys_id', '') AS sys_id, field_name, field_value
FROM published JOIN scanned_records USING (entity, run_at) JOIN leaves USING (page_id, position)
