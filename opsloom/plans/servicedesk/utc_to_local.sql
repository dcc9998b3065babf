-- uses: tasks
SELECT delivery_id,
       COLUMNS('(.*)_utc') AT TIME ZONE 'UTC' AT TIME ZONE 'Australia/Sydney' AS "\1_aest"
FROM tasks
