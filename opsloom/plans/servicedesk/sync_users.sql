-- uses: user_rows, users
SELECT r.* EXCLUDE (page_id, position)
FROM user_rows r JOIN users USING (page_id, position)
WHERE is_last_attempt AND sys_updated_on_utc >= run_at - INTERVAL 2 HOUR
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_at DESC, page_id DESC, position DESC) = 1
