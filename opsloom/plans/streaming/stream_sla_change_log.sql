-- uses: timers
SELECT DISTINCT id AS sys_id, sys_updated_on_utc AS updated_at, nullif(stage.value, '') AS stage,
       nullif(has_breached.value, '') AS has_breached
FROM timers
WHERE id <> '' AND sys_updated_on_utc IS NOT NULL
