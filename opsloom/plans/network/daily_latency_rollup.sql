-- uses: samples, customers
SELECT ['customer_day', 'customer', 'day', 'total'][grouping(customer_code, day) + 1] AS level,
       customer_code, day, count(*) AS readings, count(DISTINCT device_id) AS devices,
       avg(latency) AS mean_latency, max(latency) AS max_latency
FROM (
    SELECT *, (sample_at AT TIME ZONE 'UTC' AT TIME ZONE 'Australia/Sydney')::DATE AS day
    FROM samples LEFT JOIN customers USING (device_id)
    WHERE source_name = 'ping' AND latency IS NOT NULL
)
GROUP BY CUBE (customer_code, day)
HAVING count(*) > 0
