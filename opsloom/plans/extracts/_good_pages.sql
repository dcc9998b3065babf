-- uses: opened_pages
SELECT *, page_id = max(page_id) OVER (PARTITION BY feed, entity, run_at, scan_id, page_offset)
           AS is_last_attempt
FROM opened_pages
WHERE records IS NOT NULL
