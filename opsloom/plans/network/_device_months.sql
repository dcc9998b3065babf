-- Every device in each of the three months.
SELECT device_id, unnest(['2024-03-01', '2024-04-01', '2024-05-01']::DATE[]) AS month_start
FROM devices
