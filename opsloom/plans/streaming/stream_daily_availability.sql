-- uses: availability
SELECT * FROM availability
