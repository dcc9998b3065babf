-- uses: samples, prefer_source, customers
SELECT customer_code, month_start,
       (row_number() OVER (
           PARTITION BY customer_code, month_start ORDER BY p95_utilization DESC, instance_id
       ))::INT AS rank,
       instance_id, device_id, readings, p95_utilization
FROM (
    SELECT instance_id, device_id, month_start, count(*) AS readings,
           list_sort(list(greatest(in_utilization, out_utilization)))[(95 * readings + 99) // 100]
               AS p95_utilization
    FROM samples SEMI JOIN prefer_source USING (instance_id)
    WHERE coalesce(in_utilization, out_utilization) IS NOT NULL
    GROUP BY 1, 2, 3
) LEFT JOIN customers USING (device_id)
QUALIFY rank <= 10
