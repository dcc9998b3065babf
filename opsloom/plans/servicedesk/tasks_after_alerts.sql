-- uses: current_tasks
SELECT id AS sys_id, d.device_id, opened_at_utc AS opened_at, alert_id,
       (epoch_us(opened_at_utc) - epoch_us(ts)) // 1000000 AS lag_seconds
FROM current_tasks
JOIN (SELECT display_name, min(device_id) AS device_id FROM devices GROUP BY 1) d
  ON display_name = cmdb_ci.display_value AND display_name <> ''
LEFT JOIN alerts a
  ON a.device_id = d.device_id AND ts BETWEEN opened_at_utc - INTERVAL 1 HOUR AND opened_at_utc
WHERE opened_at_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, alert_id DESC) = 1
