-- uses: users
SELECT * FROM users WHERE id <> ''
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY sys_updated_on_utc DESC NULLS LAST, page_id DESC, position DESC
) = 1
