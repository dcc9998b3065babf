-- uses: page_records
SELECT try_cast(record ->> 'id' AS BIGINT) AS report_id, record ->> 'name' AS report_name,
       (record -> 'data')::VARCHAR AS report_data, TIMESTAMP '2024-05-10' AS timestamp
FROM page_records
WHERE feed = 'plain' AND entity = 'network_report' AND is_last_attempt
QUALIFY bool_and(
    list_has_all(json_keys(record), ['id', 'name', 'data'])
    AND (json_type(record, 'id') = 'NULL'
         OR json_type(record, 'id') LIKE '%BIGINT'
            AND try_cast(record ->> 'id' AS BIGINT) IS NOT NULL)
) OVER (PARTITION BY page_id)
