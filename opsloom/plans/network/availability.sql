-- uses: status
SELECT device_id, sample_at::DATE AS day, count(*) AS samples,
       count(*) FILTER (down) AS down_samples, 100 - 100 * down_samples / samples AS availability
FROM status
GROUP BY 1, 2
