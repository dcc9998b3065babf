-- uses: timer_loads
SELECT task, sla, delivery_id, sys_id, stage, has_breached, end_time, data_timestamp,
       CASE WHEN NOT is_later THEN 'untouched'
            WHEN bool_and(is_later) OVER (PARTITION BY task, sla) THEN 'inserted'
            ELSE 'updated' END AS action
FROM timer_loads
WHERE task IS NOT NULL AND sla IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY task, sla ORDER BY is_later DESC, delivery_id DESC) = 1
