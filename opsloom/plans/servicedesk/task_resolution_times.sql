-- uses: current_tasks
WITH closed AS (
    SELECT group_name, nullif(priority.value, '') AS priority,
           date_diff('second', opened_at_utc, closed_at_utc) AS elapsed,
           opened_at_utc AT TIME ZONE 'UTC' AT TIME ZONE 'Australia/Sydney' AS since,
           closed_at_utc AT TIME ZONE 'UTC' AT TIME ZONE 'Australia/Sydney' AS until
    FROM current_tasks
    WHERE state.value = '7' AND closed_at_utc >= opened_at_utc
)
SELECT group_name AS assignment_group, priority, count(*) AS tasks, avg(elapsed) AS mean_seconds,
       list_sort(list(elapsed))[(count(*) + 1) // 2] AS median_seconds,
       list_sort(list(elapsed))[(9 * count(*) + 9) // 10] AS p90_seconds,
       avg(coalesce(list_sum([
           greatest(0, date_diff('second', greatest(since, d + INTERVAL 9 HOUR),
                                 least(until, d + INTERVAL 17 HOUR)))
           FOR d IN generate_series(since::DATE, until::DATE, INTERVAL 1 DAY) IF isodow(d) <= 5
       ]), 0)) AS mean_business_seconds
FROM closed
GROUP BY 1, 2
