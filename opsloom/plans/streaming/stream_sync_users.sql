-- uses: user_rows, current_users
SELECT r.* EXCLUDE (page_id, position) FROM user_rows r JOIN current_users USING (page_id, position)
