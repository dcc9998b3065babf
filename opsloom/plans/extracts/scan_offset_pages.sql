-- uses: scanned_records
SELECT page_id, position, scan_id, entity, run_at, page_offset + position AS record_offset,
       record ->> if(feed = 'poll', '$.sys_id.value', '$.sys_id') AS sys_id
FROM scanned_records
WHERE feed IN ('poll', 'snapshot')
