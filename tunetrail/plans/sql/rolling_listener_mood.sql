-- uses: timed_plays, scored_tracks
SELECT DISTINCT listener_id, instant::DATE AS play_date,
    count(*) OVER (PARTITION BY listener_id, instant::DATE) AS day_entries,
    count(*) OVER past_week AS window_entries,
    avg(danceable) OVER past_week AS danceability_score,
    avg(bright) OVER past_week AS brightness_score
FROM timed_plays JOIN scored_tracks USING (track_id)
WINDOW past_week AS (PARTITION BY listener_id ORDER BY instant::DATE RANGE INTERVAL 6 DAY PRECEDING)
