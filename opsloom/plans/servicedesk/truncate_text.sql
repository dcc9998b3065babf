-- uses: expand_value_display
SELECT delivery_id,
       left(COLUMNS('^(number|state|priority|assign|cmdb|parent|short|sys|opened|closed)'), 190),
       left(COLUMNS('^(description|comments|work_notes|u_shared|close_notes|approval)'), 3000)
FROM expand_value_display
