-- uses: page_records
SELECT record ->> 'task_id' AS task_id, record ->> 'start_time' AS start_time,
       record ->> 'end_time' AS end_time, record ->> 'status' AS status
FROM page_records
WHERE feed = 'plain' AND entity = 'sla' AND is_last_attempt
QUALIFY bool_and(
    list_has_all(json_keys(record), ['task_id', 'start_time', 'end_time', 'status'])
) OVER (PARTITION BY page_id)
