-- uses: timer_loads
SELECT sys_id, s.task, s.percentage, u.stage, u.has_breached, u.end_time, u.data_timestamp
FROM (
    SELECT * FROM timer_loads WHERE NOT is_later
    QUALIFY row_number() OVER (PARTITION BY sys_id ORDER BY delivery_id) = 1
) s
JOIN timer_loads u USING (sys_id)
WHERE u.is_later OR u.delivery_id = s.delivery_id
QUALIFY row_number() OVER (PARTITION BY sys_id ORDER BY u.is_later DESC, u.delivery_id DESC) = 1
