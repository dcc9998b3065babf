-- Each instance with its device and lower-case data source.
SELECT i.instance_id, i.device_id, lower(d.datasource_name) AS source_name
FROM instances i LEFT JOIN datasources d USING (datasource_id)
