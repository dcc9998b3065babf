SELECT link, missing_id, count(*) AS affected_rows
FROM (
    SELECT 'datasources.device_id', device_id FROM datasources ANTI JOIN devices USING (device_id)
    UNION ALL
    SELECT 'instances.device_id', device_id FROM instances ANTI JOIN devices USING (device_id)
    UNION ALL
    SELECT 'sample_pages.device_id', device_id FROM sample_pages ANTI JOIN devices USING (device_id)
    UNION ALL
    SELECT 'alerts.device_id', device_id FROM alerts ANTI JOIN devices USING (device_id)
    UNION ALL
    SELECT 'instances.datasource_id', datasource_id
    FROM instances ANTI JOIN datasources USING (datasource_id)
    UNION ALL
    SELECT 'sample_pages.instance_id', instance_id
    FROM sample_pages ANTI JOIN instances USING (instance_id)
    UNION ALL
    SELECT 'instances.instance_id', instance_id
    FROM instances ANTI JOIN sample_pages USING (instance_id)
) broken(link, missing_id)
GROUP BY 1, 2
