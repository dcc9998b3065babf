SELECT '2024/05/10/20240510_monitoring_device.json' AS snapshot_path, device_id, name, display_name
FROM devices
