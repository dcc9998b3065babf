SELECT alert_id::VARCHAR AS alert_id, device_id::VARCHAR AS device_id, ts,
       nullif(severity, '') AS severity, TIMESTAMP '2024-05-10' AS data_timestamp
FROM alerts
