-- uses: project_load_columns, current_tasks
SELECT c.* EXCLUDE (delivery_id), polled_at AS data_timestamp
FROM project_load_columns c JOIN current_tasks USING (delivery_id)
WHERE length(id) <= 190
