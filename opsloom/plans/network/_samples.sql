-- uses: explode_samples, sources
-- Every sample with its measures as numbers.
SELECT * EXCLUDE (numbers),
       epoch_ms(time_ms) AS sample_at,
       date_trunc('month', epoch_ms(time_ms))::DATE AS month_start,
       numbers[2] AS second_number,
       numbers[list_position(datapoints, 'average')] AS latency,
       numbers[list_position(datapoints, 'PingLossPercent')] AS packet_loss,
       numbers[list_position(datapoints, 'InOctets')] AS in_octets,
       numbers[list_position(datapoints, 'OutOctets')] AS out_octets,
       numbers[list_position(datapoints, 'InUtilizationPercent')] AS in_utilization,
       numbers[list_position(datapoints, 'OutUtilizationPercent')] AS out_utilization
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END
        FOR cell IN cells
    ] AS numbers
    FROM explode_samples
) LEFT JOIN sources USING (instance_id)
