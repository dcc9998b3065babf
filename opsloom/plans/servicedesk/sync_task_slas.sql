-- uses: timer_rows, filter_open_or_recent
SELECT * EXCLUDE (delivery_id)
FROM timer_rows
WHERE delivery_id IN (SELECT delivery_id FROM filter_open_or_recent)
QUALIFY row_number() OVER (PARTITION BY sys_id ORDER BY delivery_id DESC) = 1
