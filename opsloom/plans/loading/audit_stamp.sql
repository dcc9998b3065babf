SELECT *, TIMESTAMP '2024-05-10' AS data_timestamp FROM alerts
