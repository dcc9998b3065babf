-- uses: samples, prefer_source
SELECT device_id, month_start,
       sum(out_octets) / 1048576 AS transmit_mb, sum(in_octets) / 1048576 AS receive_mb
FROM samples SEMI JOIN prefer_source USING (instance_id)
GROUP BY 1, 2
