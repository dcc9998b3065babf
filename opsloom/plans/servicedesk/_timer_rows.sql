-- uses: timers
-- Every timer delivery with a usable key, as it would be stored.
SELECT delivery_id,
       nullif(regexp_replace(left(COLUMNS('_value$'), 190), '[^\x20-\x7F]', '', 'g'), ''),
       COLUMNS('(sys.*)_utc') AT TIME ZONE 'UTC' AT TIME ZONE 'Australia/Sydney' AS "\1_aest",
       COLUMNS('(planned.*)_utc') AT TIME ZONE 'UTC' AT TIME ZONE 'Australia/Sydney' AS "\1_aest",
       id AS sys_id, polled_at AS data_timestamp
FROM (
    SELECT *,
           task.value AS task_value, task.display_value AS task_display_value,
           sla.value AS sla_value, sla.display_value AS sla_display_value,
           stage.value AS stage_value, stage.display_value AS stage_display_value,
           has_breached.value AS has_breached_value,
           has_breached.display_value AS has_breached_display_value,
           percentage.value AS percentage_value,
           percentage.display_value AS percentage_display_value,
           start_time.value AS start_time_value,
           start_time.display_value AS start_time_display_value,
           planned_end_time.value AS planned_end_time_value,
           planned_end_time.display_value AS planned_end_time_display_value,
           end_time.value AS end_time_value, end_time.display_value AS end_time_display_value,
           sys_created_on.value AS sys_created_on_value,
           sys_created_on.display_value AS sys_created_on_display_value,
           sys_updated_on.value AS sys_updated_on_value,
           sys_updated_on.display_value AS sys_updated_on_display_value
    FROM timers
)
WHERE length(id) BETWEEN 1 AND 190
