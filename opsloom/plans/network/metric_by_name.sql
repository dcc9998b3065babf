-- uses: explode_samples
SELECT page_id, position,
       cells[list_position(datapoints, 'average')] AS latency,
       cells[list_position(datapoints, 'PingLossPercent')] AS packet_loss,
       cells[list_position(datapoints, 'InOctets')] AS in_octets,
       cells[list_position(datapoints, 'OutOctets')] AS out_octets,
       cells[list_position(datapoints, 'InUtilizationPercent')] AS in_utilization,
       cells[list_position(datapoints, 'OutUtilizationPercent')] AS out_utilization
FROM explode_samples
