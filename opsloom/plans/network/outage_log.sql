-- uses: device_availability, outage_intervals
SELECT device_id, month_start, count(outage_no) AS outages,
       coalesce(list(
           strftime(down_at, '%m/%d/%Y %H:%M:%S - ') || strftime(up_at, '%m/%d/%Y %H:%M:%S ')
               || duration
           ORDER BY outage_no
       ) FILTER (outage_no IS NOT NULL), []) AS entries
FROM device_availability LEFT JOIN outage_intervals USING (device_id, month_start)
GROUP BY 1, 2
