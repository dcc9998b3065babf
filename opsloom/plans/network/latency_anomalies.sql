-- uses: samples
SELECT page_id, position, device_id, instance_id, sample_at, latency,
       list_sort(recent)[(len(recent) + 1) // 2] AS baseline
FROM (
    SELECT *, list(latency) OVER (
        PARTITION BY instance_id
        ORDER BY time_ms, page_id, position ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
    ) AS recent
    FROM samples
    WHERE source_name = 'ping' AND latency IS NOT NULL
)
WHERE len(recent) >= 10 AND latency > 2 * baseline
