-- uses: status, customers, current_tasks, current_timers
WITH placed AS (
    SELECT t.*, device_id
    FROM current_tasks t
    LEFT JOIN (SELECT display_name, min(device_id) AS device_id FROM devices GROUP BY 1)
      ON display_name = nullif(cmdb_ci.display_value, '')
), happenings AS (
    SELECT device_id, sample_at AS moment, if(down, 'down', 'up') AS kind FROM status
    UNION ALL SELECT device_id, ts, 'alert' FROM (SELECT DISTINCT * FROM alerts)
    UNION ALL SELECT device_id, opened_at_utc, 'opened' FROM placed
    UNION ALL SELECT device_id, closed_at_utc, 'closed' FROM placed WHERE state.value = '7'
    UNION ALL
    SELECT device_id, end_time_utc, has_breached.value
    FROM current_timers LEFT JOIN placed p ON p.id = task.value
    WHERE stage.value = 'completed' AND has_breached.value IN ('true', 'false')
)
SELECT customer_code, date_trunc('month', moment)::DATE AS month_start,
       100 * avg((kind = 'up')::INT) FILTER (kind IN ('up', 'down')) AS availability,
       count(*) FILTER (kind = 'alert') AS alerts,
       count(*) FILTER (kind = 'opened') AS tasks_opened,
       count(*) FILTER (kind = 'closed') AS tasks_closed,
       count(*) FILTER (kind IN ('true', 'false')) AS timers,
       100 * avg((kind = 'false')::INT) FILTER (kind IN ('true', 'false')) AS attainment
FROM happenings LEFT JOIN customers USING (device_id)
WHERE moment IS NOT NULL
GROUP BY 1, 2
