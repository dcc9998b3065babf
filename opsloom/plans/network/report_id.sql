SELECT device_id, '01_04_2024_' || coalesce(name, '') AS report_id FROM devices
