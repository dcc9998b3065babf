-- uses: outages
SELECT page_id, position, device_id, down_at, up_at, is_open FROM outages
