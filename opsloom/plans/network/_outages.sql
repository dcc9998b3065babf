-- uses: status
-- Samples with equally many up samples before them are a run of down samples and at most one up.
SELECT device_id,
       row_number() OVER (PARTITION BY device_id ORDER BY ups_before) AS outage_no,
       arg_min(page_id, seq) AS page_id, arg_min(position, seq) AS position,
       min(sample_at) AS down_at, max(sample_at) AS up_at, bool_and(down) AS is_open,
       count(*) FILTER (down) AS down_samples, max(time_ms) - min(time_ms) AS length_ms
FROM (
    SELECT *, count(*) FILTER (NOT down) OVER (
        PARTITION BY device_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS ups_before
    FROM status
)
GROUP BY device_id, ups_before
HAVING bool_or(down)
