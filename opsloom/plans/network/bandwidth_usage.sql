-- uses: samples, prefer_source
SELECT instance_id, month_start, device_id,
       sum(out_octets) / 1048576 AS transmit_mb, sum(in_octets) / 1048576 AS receive_mb,
       avg(out_utilization) AS transmit_utilization, avg(in_utilization) AS receive_utilization
FROM samples SEMI JOIN prefer_source USING (instance_id)
GROUP BY 1, 2, 3
