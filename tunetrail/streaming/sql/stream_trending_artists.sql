-- uses: timed_plays
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist_id)::INTEGER AS trend_rank,
    artist_id, count(*) AS play_count
FROM (
    SELECT artist_id, time_bucket(INTERVAL 6 HOUR, instant) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM timed_plays JOIN song_data USING (track_id)
    WHERE artist_id <> ''
)
GROUP BY window_start, artist_id
QUALIFY trend_rank <= 10
