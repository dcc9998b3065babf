SELECT page_id, run_at,
       (run_at AT TIME ZONE 'UTC' AT TIME ZONE 'Australia/Sydney')::DATE AS local_day,
       strftime(local_day, '%Y/%m/%d/%Y%m%d_snow_') || entity || '.json' AS snapshot_path
FROM api_pages
