-- uses: status
SELECT device_id, month_start,
       row_number() OVER (PARTITION BY device_id, month_start ORDER BY ups_before) AS outage_no,
       min(sample_at) AS down_at, max(sample_at) AS up_at, bool_and(down) AS is_open,
       (max(time_ms) - min(time_ms)) // 1000 AS seconds,
       format('{}d {}h {}m {}s', seconds // 86400, seconds % 86400 // 3600, seconds % 3600 // 60,
              seconds % 60) AS duration
FROM (
    SELECT *, count(*) FILTER (NOT down) OVER (
        PARTITION BY device_id, month_start
        ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS ups_before
    FROM status
)
GROUP BY device_id, month_start, ups_before
HAVING bool_or(down)
