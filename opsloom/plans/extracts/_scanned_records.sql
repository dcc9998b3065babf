-- uses: page_records, scans
SELECT r.*
FROM page_records r JOIN scans USING (feed, entity, run_at, scan_id)
WHERE complete AND is_last_attempt AND page_offset < end_offset
