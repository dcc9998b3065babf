-- uses: project_load_columns
SELECT delivery_id, COLUMNS('^(number|state|short_description|sys|opened_at|closed_at)_')
FROM project_load_columns
