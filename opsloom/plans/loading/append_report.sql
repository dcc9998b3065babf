-- uses: timer_loads
SELECT delivery_id, sys_id, stage, has_breached, if(is_later, NULL, percentage) AS percentage,
       end_time, data_timestamp
FROM timer_loads
