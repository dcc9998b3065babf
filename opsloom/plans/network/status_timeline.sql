-- uses: order_samples
SELECT device_id, seq, epoch_ms(time_ms) AS sample_at, if(down, 'Down', 'Up') AS status,
       coalesce(down <> was_down, false) AS changed
FROM order_samples
