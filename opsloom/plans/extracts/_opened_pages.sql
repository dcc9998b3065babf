-- Every page with its outcome and, if it is good, its records.
SELECT * EXCLUDE (body, found),
       CASE WHEN http_status = 404 THEN 'not_found'
            WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN NOT coalesce(json_valid(body), false) THEN 'malformed'
            WHEN json_type(found) IS DISTINCT FROM 'ARRAY' THEN 'no_array'
            WHEN json_array_length(found) = 0 THEN 'empty'
            ELSE 'ok' END AS outcome,
       CASE WHEN outcome IN ('ok', 'empty') THEN json_extract(found, '$[*]') END AS records
FROM (
    SELECT *, json_extract(
        CASE WHEN json_valid(body) THEN body END,
        CASE WHEN feed IN ('poll', 'snapshot') THEN '$.result'
             WHEN feed = 'listing' THEN '$.data.items' ELSE '$' END
    ) AS found
    FROM api_pages
)
