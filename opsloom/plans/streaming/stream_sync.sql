-- uses: timer_rows, current_timers
SELECT r.* EXCLUDE (delivery_id) FROM timer_rows r JOIN current_timers USING (delivery_id)
