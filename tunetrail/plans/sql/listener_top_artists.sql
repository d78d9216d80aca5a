WITH tracks AS (
    SELECT listener_id, artist_id, track_id, count(*) AS times, coalesce(sum(duration_sec), 0) AS seconds
    FROM plays JOIN song_data USING (track_id)
    WHERE artist_id <> ''
    GROUP BY listener_id, artist_id, track_id
), heard AS (
    SELECT listener_id, artist_id, sum(times)::BIGINT AS play_count, sum(seconds)::BIGINT AS listened_sec,
        first(track_id ORDER BY times DESC, track_id) AS top_track_id
    FROM tracks
    GROUP BY listener_id, artist_id
)
SELECT listener_id,
    row_number() OVER (PARTITION BY listener_id ORDER BY listened_sec DESC, play_count DESC, artist_id)::INTEGER
        AS artist_rank,
    artist_id, artist_name, play_count, listened_sec, top_track_id
FROM heard LEFT JOIN artist_data USING (artist_id)
QUALIFY artist_rank <= 5
