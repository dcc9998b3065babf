-- uses: status
SELECT device_id, time_ms, page_id, position, down FROM status
