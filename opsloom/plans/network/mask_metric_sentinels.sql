-- uses: samples
SELECT page_id, position, latency, packet_loss, in_octets, out_octets, in_utilization,
       out_utilization
FROM samples
