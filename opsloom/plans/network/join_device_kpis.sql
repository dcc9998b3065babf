-- uses: alert_counts, device_availability, ping_averages, bandwidth_totals, bandwidth_utilization
SELECT device_id, month_start, availability, average_packet_loss, average_latency,
       nullif(alerts, 0) AS alerts, transmit_mb, receive_mb, transmit_utilization,
       receive_utilization
FROM alert_counts
LEFT JOIN device_availability USING (device_id, month_start)
LEFT JOIN ping_averages USING (device_id, month_start)
LEFT JOIN bandwidth_totals USING (device_id, month_start)
LEFT JOIN bandwidth_utilization USING (device_id, month_start)
