-- uses: truncate_text
SELECT delivery_id, regexp_replace(COLUMNS('_value$'), '[^\x20-\x7F]', '', 'g') FROM truncate_text
