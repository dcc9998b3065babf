-- uses: outages, status
SELECT device_id, down_at, up_at AS last_sample_at, down_samples, length_ms // 1000 AS seconds,
       (SELECT max(sample_at) FROM status s WHERE s.device_id = o.device_id AND NOT down)
           AS last_up_at
FROM outages o
WHERE is_open
