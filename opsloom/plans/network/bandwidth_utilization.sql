-- uses: samples, prefer_source
SELECT device_id, month_start,
       avg(out_utilization) AS transmit_utilization, avg(in_utilization) AS receive_utilization
FROM samples SEMI JOIN prefer_source USING (instance_id)
GROUP BY 1, 2
