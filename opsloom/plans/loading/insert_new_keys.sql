-- uses: timer_loads
SELECT sys_id, delivery_id, stage, has_breached, end_time, data_timestamp
FROM timer_loads
WHERE sys_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sys_id ORDER BY is_later, delivery_id) = 1
