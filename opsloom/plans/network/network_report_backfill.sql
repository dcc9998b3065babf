-- uses: kpi_to_double, customers
SELECT device_id, month_start, customer_code, k.* EXCLUDE (device_id, month_start)
FROM kpi_to_double k JOIN customers USING (device_id)
