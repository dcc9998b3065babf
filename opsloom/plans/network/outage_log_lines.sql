-- uses: outage_log
SELECT device_id, month_start, generate_subscripts(entries, 1) AS line_no, unnest(entries) AS entry
FROM outage_log
