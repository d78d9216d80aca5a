-- uses: pending
SELECT isrc, count(DISTINCT track_id) AS track_count, count(listener_id) AS play_count
FROM pending JOIN song_data USING (isrc) LEFT JOIN plays USING (track_id)
GROUP BY isrc
