SELECT page_id::VARCHAR AS page_id, scan_id::VARCHAR AS scan_id, nullif(feed, '') AS feed,
       nullif(entity, '') AS entity, run_at::DATE AS run_at, page_offset::VARCHAR AS page_offset,
       page_limit, http_status::DOUBLE AS http_status, TIMESTAMP '2024-05-10' AS data_timestamp
FROM api_pages
WHERE length(entity) <= 190
