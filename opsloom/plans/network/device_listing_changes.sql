-- uses: scanned_records
WITH listed AS (
    SELECT try_cast(record ->> 'id' AS BIGINT) AS device_id, run_at AS listed_at,
           record ->> 'name' AS listed_name, record ->> 'displayName' AS listed_display_name
    FROM scanned_records
    WHERE feed = 'listing' AND entity = 'device' AND device_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY device_id ORDER BY run_at DESC, page_id DESC, position DESC
    ) = 1
)
SELECT device_id, name, display_name, listed_at, listed_name, listed_display_name,
       CASE WHEN l.device_id IS NULL THEN 'unlisted' WHEN d.device_id IS NULL THEN 'retired'
            WHEN name IS DISTINCT FROM listed_name
              OR display_name IS DISTINCT FROM listed_display_name THEN 'renamed' END AS change
FROM devices d FULL JOIN listed l USING (device_id)
WHERE change IS NOT NULL
