-- uses: device_availability, customers
WITH months AS (
    SELECT customer_code, month_start, count(*) AS devices,
           100 * sum(samples - down_samples) / sum(samples) AS availability,
           count(*) FILTER (100 * (samples - down_samples) < 99 * samples) AS devices_below_target,
           first(device_id ORDER BY (samples - down_samples) / samples, device_id)
               AS worst_device_id
    FROM device_availability LEFT JOIN customers USING (device_id)
    GROUP BY 1, 2
)
SELECT m.*, p.availability AS previous_availability
FROM months m
LEFT JOIN months p ON p.customer_code IS NOT DISTINCT FROM m.customer_code
                  AND p.month_start = m.month_start - INTERVAL 1 MONTH
