-- uses: outages
SELECT device_id, down_at, up_at, length_ms // 1000 AS seconds,
       format('{}d {}h {}m {}s', seconds // 86400, seconds % 86400 // 3600, seconds % 3600 // 60,
              seconds % 60) AS duration
FROM outages
