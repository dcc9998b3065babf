-- uses: timers
SELECT delivery_id, polled_at, id AS sys_id, sys_updated_on_utc AS updated_at
FROM timers
WHERE stage.value = 'in_progress' OR sys_updated_on_utc >= polled_at - INTERVAL 2 HOUR
