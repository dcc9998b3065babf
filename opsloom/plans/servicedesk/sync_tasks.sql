-- uses: project_load_columns, filter_updated_within
SELECT c.* EXCLUDE (delivery_id), polled_at AS data_timestamp
FROM project_load_columns c JOIN filter_updated_within USING (delivery_id)
WHERE length(c.sys_id) BETWEEN 1 AND 190
QUALIFY row_number() OVER (PARTITION BY c.sys_id ORDER BY delivery_id DESC) = 1
