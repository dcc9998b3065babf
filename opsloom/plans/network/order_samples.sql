-- uses: status
SELECT device_id, time_ms, page_id, position, down,
       lag(down) OVER (PARTITION BY device_id ORDER BY seq) AS was_down, seq
FROM status
