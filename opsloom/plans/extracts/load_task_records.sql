-- uses: page_records
SELECT record ->> 'sys_id' AS task_id, record ->> 'number' AS task_number,
       record ->> 'state' AS status, record ->> 'opened_at' AS opened_at
FROM page_records
WHERE feed = 'plain' AND entity = 'task' AND is_last_attempt
QUALIFY bool_and(
    list_has_all(json_keys(record), ['sys_id', 'number', 'state', 'opened_at'])
) OVER (PARTITION BY page_id)
