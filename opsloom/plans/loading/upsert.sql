-- uses: timer_loads
SELECT sys_id, stage, percentage, data_timestamp
FROM timer_loads
WHERE length(sys_id) <= 190
QUALIFY row_number() OVER (PARTITION BY sys_id ORDER BY is_later DESC, delivery_id DESC) = 1
