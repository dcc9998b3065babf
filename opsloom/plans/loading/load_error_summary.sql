-- uses: verdicts
SELECT table_name, polled_at::DATE AS load_date, reject_reason, count(*) AS rejected,
       min(delivery_id) AS first_delivery_id, first(sys_id ORDER BY delivery_id) AS first_key
FROM verdicts
WHERE reject_reason IS NOT NULL
GROUP BY 1, 2, 3
