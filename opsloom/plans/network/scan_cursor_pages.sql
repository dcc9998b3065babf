WITH RECURSIVE kept AS (
    SELECT instance_id, coalesce(page_params, '') AS sent, nullif(next_page_params, '') AS onward,
           coalesce(list_count(times), 0) AS samples, list_max(times) AS last_ms
    FROM sample_pages
    QUALIFY row_number() OVER (PARTITION BY instance_id, sent ORDER BY page_id DESC) = 1
), walk AS (
    SELECT *, [sent] AS trail FROM kept WHERE sent = ''
    UNION ALL
    SELECT k.*, list_append(w.trail, k.sent)
    FROM walk w JOIN kept k ON k.instance_id = w.instance_id AND k.sent = w.onward
    WHERE NOT list_contains(w.trail, k.sent)
), walks AS (
    SELECT instance_id, count(*) AS pages, sum(samples)::BIGINT AS samples, max(last_ms) AS last_ms,
           bool_or(onward IS NULL) AS ends, bool_or(list_contains(trail, onward)) AS loops
    FROM walk
    GROUP BY instance_id
)
SELECT instance_id,
       CASE WHEN ends THEN 'complete' WHEN loops THEN 'loop' ELSE 'broken' END AS outcome,
       coalesce(pages, 0) AS pages, n - coalesce(pages, 0) AS unreached_pages,
       coalesce(samples, 0) AS samples, epoch_ms(last_ms) AS last_sample_at
FROM (SELECT instance_id, count(*) AS n FROM kept GROUP BY 1) LEFT JOIN walks USING (instance_id)
