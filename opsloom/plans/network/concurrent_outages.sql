-- uses: outages, customers
WITH spans AS (
    SELECT customer_code, device_id, down_at, up_at
    FROM outages LEFT JOIN customers USING (device_id)
), instants AS (
    SELECT customer_code, down_at AS instant FROM spans
    UNION
    SELECT customer_code, unnest(generate_series(down_at::DATE::TIMESTAMP, up_at, INTERVAL 1 DAY))
    FROM spans
), levels AS (
    SELECT i.customer_code, instant, count(DISTINCT device_id) AS down
    FROM instants i
    JOIN spans s ON s.customer_code IS NOT DISTINCT FROM i.customer_code
                AND down_at <= instant AND instant < up_at
    GROUP BY 1, 2
)
SELECT customer_code, instant::DATE AS day, max(down) AS peak_devices,
       first(instant ORDER BY down DESC, instant) AS peak_at
FROM levels
GROUP BY 1, 2
