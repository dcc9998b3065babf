SELECT device_id, count(DISTINCT alert_id) AS alerts
FROM alerts
WHERE ts >= '2024-04-01' AND ts < '2024-05-01'
GROUP BY device_id
