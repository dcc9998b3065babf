-- uses: samples
SELECT page_id, position, instance_id, device_id, source_name, sample_at,
       CASE WHEN source_name = 'hoststatus' THEN second_number END AS idle_seconds,
       latency, packet_loss, in_octets, out_octets, in_utilization, out_utilization
FROM samples
