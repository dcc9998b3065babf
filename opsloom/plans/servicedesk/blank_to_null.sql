-- uses: strip_non_ascii
SELECT delivery_id, nullif(COLUMNS('_value$'), '') FROM strip_non_ascii
