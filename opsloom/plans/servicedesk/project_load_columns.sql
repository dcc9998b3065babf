-- uses: blank_to_null, utc_to_local
SELECT *
FROM blank_to_null
JOIN utc_to_local USING (delivery_id)
JOIN (SELECT delivery_id, sys_id.value AS sys_id FROM task_records) USING (delivery_id)
