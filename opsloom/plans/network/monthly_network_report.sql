-- uses: filter_by_properties, kpi_to_double
SELECT '01_04_2024_' || coalesce(d.name, '') AS report_id, 'Customer' AS customer_name,
       TIMESTAMP '2024-04-01' AS report_date, nullif(d.name, '') AS name,
       nullif(display_name, '') AS display_name, k.* EXCLUDE (device_id, month_start),
       TIMESTAMP '2024-05-10' AS data_timestamp
FROM filter_by_properties d JOIN kpi_to_double k USING (device_id)
WHERE month_start = DATE '2024-04-01'
QUALIFY row_number() OVER (PARTITION BY coalesce(d.name, '') ORDER BY device_id DESC) = 1
