-- uses: kpi_to_double
SELECT customer_code, '01_04_2024_' || coalesce(d.name, '') AS report_id,
       TIMESTAMP '2024-04-01' AS report_date, nullif(d.name, '') AS name,
       nullif(display_name, '') AS display_name, k.* EXCLUDE (device_id, month_start),
       TIMESTAMP '2024-05-10' AS data_timestamp
FROM (
    SELECT *, unnest([p.value FOR p IN inherited_properties IF p.name = 'cmdb.customer_code'])
                  AS customer_code
    FROM devices
    WHERE len([p FOR p IN system_properties IF p.name = 'system.staticgroups'
               AND p.value IN ('Network/WAN', 'Network/Stores')]) > 0
) d JOIN kpi_to_double k USING (device_id)
WHERE month_start = DATE '2024-04-01' AND customer_code <> ''
QUALIFY row_number() OVER (PARTITION BY customer_code, report_id ORDER BY device_id DESC) = 1
