-- uses: samples
SELECT instance_id, DATE '2024-04-01' AS month_start,
       1711929600::BIGINT AS start_epoch, 1714521600::BIGINT AS end_epoch,
       min(time_ms) // 1000 AS first_sample_epoch, max(time_ms) // 1000 AS last_sample_epoch
FROM samples
WHERE month_start = DATE '2024-04-01'
GROUP BY instance_id
