-- uses: good_pages
-- Every scan with the offset at which it ends, and whether it is complete.
SELECT feed, entity, run_at, scan_id, end_offset,
       end_offset IS NOT DISTINCT FROM
           coalesce(sum(page_limit) FILTER (is_last_attempt AND page_offset < end_offset), 0)
           AS complete
FROM (
    SELECT p.*, is_last_attempt,
           min(p.page_offset) FILTER (p.http_status = 404 OR is_last_attempt AND outcome = 'empty')
               OVER (PARTITION BY p.feed, p.entity, p.run_at, p.scan_id) AS end_offset
    FROM api_pages p LEFT JOIN good_pages USING (page_id)
)
GROUP BY 1, 2, 3, 4, 5
