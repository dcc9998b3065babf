SELECT lower(datasource_name) AS source_name, count(DISTINCT d.device_id) AS devices,
       count(DISTINCT datasource_id) AS sources, count(instance_id) AS instances,
       count(*) FILTER (instance_id IS NULL) AS empty_sources
FROM datasources d LEFT JOIN instances USING (datasource_id)
WHERE d.device_id IN (SELECT device_id FROM devices)
GROUP BY 1
