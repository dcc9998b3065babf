-- uses: status, outages
SELECT device_id, count(outage_no) AS outages,
       avg(length_ms / 1000) FILTER (NOT is_open) AS mean_repair_seconds,
       max(length_ms / 1000) AS longest_seconds, avg(pause_ms / 1000) AS mean_between_seconds
FROM (SELECT DISTINCT device_id FROM status)
LEFT JOIN (
    SELECT *, epoch_ms(lead(down_at) OVER (PARTITION BY device_id ORDER BY outage_no))
              - epoch_ms(up_at) AS pause_ms
    FROM outages
) USING (device_id)
GROUP BY device_id
