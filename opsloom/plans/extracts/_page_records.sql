-- uses: good_pages
SELECT * EXCLUDE (records), (generate_subscripts(records, 1) - 1)::INT AS position,
       unnest(records) AS record
FROM good_pages
