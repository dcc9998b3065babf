-- uses: samples, prefer_source
SELECT instance_id, device_id, count(*) AS days,
       regr_intercept(mean, day - DATE '2024-05-10') AS fitted_now,
       regr_intercept(mean, day - DATE '2024-06-09') AS forecast
FROM (
    SELECT instance_id, device_id, sample_at::DATE AS day, avg(in_utilization) AS mean
    FROM samples SEMI JOIN prefer_source USING (instance_id)
    WHERE in_utilization IS NOT NULL
    GROUP BY 1, 2, 3
)
GROUP BY 1, 2
HAVING count(*) >= 14
