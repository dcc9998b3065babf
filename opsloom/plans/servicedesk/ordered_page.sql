-- uses: ordered_pages
SELECT * FROM ordered_pages ORDER BY row_offset LIMIT 20000 OFFSET 0
