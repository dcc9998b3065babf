-- uses: samples
SELECT page_id, position, instance_id, time_ms FROM samples WHERE month_start = DATE '2024-04-01'
