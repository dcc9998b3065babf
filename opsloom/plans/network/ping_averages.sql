-- uses: samples
SELECT device_id, month_start, count(*) AS samples,
       count(latency) AS latency_readings, avg(latency) AS average_latency,
       count(packet_loss) AS loss_readings, avg(packet_loss) AS average_packet_loss
FROM samples
WHERE source_name = 'ping'
GROUP BY 1, 2
