SELECT instance_id AS probe_id, device_id AS host_id, display_name AS label FROM instances
