-- uses: tasks
SELECT id AS sys_id, if(synced_at IS NULL, 'missing', 'stale') AS problem,
       max(sys_updated_on_utc) AS newest_at, synced_at,
       count(DISTINCT sys_updated_on_utc) AS missed_versions
FROM tasks
LEFT JOIN (
    SELECT id, arg_max(sys_updated_on_utc, delivery_id) AS synced_at
    FROM tasks
    WHERE sys_updated_on_utc >= polled_at - INTERVAL 1 HOUR
    GROUP BY id
) USING (id)
WHERE length(id) BETWEEN 1 AND 190 AND sys_updated_on_utc > coalesce(synced_at, '-infinity')
GROUP BY id, synced_at
