-- uses: device_months
SELECT m.device_id, month_start, count(DISTINCT alert_id) AS alerts,
       count(DISTINCT alert_id) FILTER (lower(severity) = 'critical') AS critical_alerts,
       count(DISTINCT alert_id) FILTER (lower(severity) = 'error') AS error_alerts,
       count(DISTINCT alert_id) FILTER (lower(severity) = 'warn') AS warn_alerts,
       count(DISTINCT alert_id) FILTER (
           coalesce(lower(severity), '') NOT IN ('critical', 'error', 'warn')
       ) AS other_alerts
FROM device_months m
LEFT JOIN alerts a ON a.device_id = m.device_id AND date_trunc('month', ts)::DATE = month_start
GROUP BY 1, 2
