WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY device_id ORDER BY ts) + INTERVAL 600 SECOND AS apart
    FROM (SELECT DISTINCT * FROM alerts)
), numbered AS (
    SELECT *, count(*) FILTER (apart) OVER (PARTITION BY device_id ORDER BY ts) AS burst FROM marked
)
SELECT device_id, min(ts) AS first_at, max(ts) AS last_at, count(*) AS alerts,
       count(*) FILTER (lower(severity) = 'critical') AS critical_alerts
FROM numbered
GROUP BY device_id, burst
HAVING count(*) >= 5
