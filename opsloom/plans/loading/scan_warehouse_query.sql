SELECT device_id, display_name, count(*) AS deliveries, max(ts) AS last_alert_at
FROM alerts JOIN devices USING (device_id)
GROUP BY 1, 2
