-- uses: tasks
SELECT delivery_id, polled_at, id AS sys_id, sys_updated_on_utc AS updated_at
FROM tasks
WHERE sys_updated_on_utc >= polled_at - INTERVAL 1 HOUR
