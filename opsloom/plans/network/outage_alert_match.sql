-- uses: outages
SELECT o.device_id, outage_no, down_at, up_at, count(DISTINCT alert_id) AS alerts,
       min(ts) AS first_alert_at
FROM outages o
LEFT JOIN alerts a ON a.device_id = o.device_id AND ts BETWEEN down_at - INTERVAL 6 HOUR AND up_at
GROUP BY 1, 2, 3, 4
