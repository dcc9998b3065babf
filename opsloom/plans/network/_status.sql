-- uses: samples
-- Every status sample with its place in its device's order.
SELECT device_id, month_start, time_ms, sample_at, page_id, position,
       NOT (cells[2] IS NULL OR coalesce(second_number < 360, false)) AS down,
       row_number() OVER (PARTITION BY device_id ORDER BY time_ms, page_id, position) AS seq
FROM samples
WHERE source_name = 'hoststatus'
