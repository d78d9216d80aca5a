-- uses: timed_plays
WITH heard AS (
    SELECT listener_id, track_id, nullif(artist_id, '') AS artist_id, date_trunc('week', instant)::DATE AS week_start,
        min(week_start) OVER (PARTITION BY listener_id, track_id) AS track_week,
        min(week_start) OVER (PARTITION BY listener_id, artist_id) AS artist_week
    FROM timed_plays LEFT JOIN song_data USING (track_id)
    WHERE track_id <> ''
), weeks AS (
    SELECT listener_id, week_start, count(*) AS play_count, count(DISTINCT track_id) AS track_count,
        count(DISTINCT track_id) FILTER (track_week = week_start) AS new_tracks,
        count(DISTINCT artist_id) FILTER (artist_week = week_start) AS new_artists
    FROM heard
    GROUP BY listener_id, week_start
)
SELECT *, sum(new_tracks) OVER (PARTITION BY listener_id ORDER BY week_start)::BIGINT AS known_tracks FROM weeks
