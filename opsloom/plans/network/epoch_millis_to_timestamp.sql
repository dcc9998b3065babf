-- uses: explode_samples
SELECT page_id, position, time_ms, epoch_ms(time_ms) AS sample_at FROM explode_samples
