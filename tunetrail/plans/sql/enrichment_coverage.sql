SELECT
    CASE WHEN plays.track_id IS NULL THEN 'no_track'
        WHEN song_data.track_id IS NULL THEN 'no_song'
        WHEN song_data.isrc IS NULL THEN 'no_isrc'
        WHEN danceability IS NOT NULL AND timbre IS NOT NULL THEN 'complete'
        WHEN mbid IS NOT NULL THEN 'incomplete'
        WHEN song_data.isrc IN (SELECT isrc FROM failed_isrcs) THEN 'failed'
        WHEN song_data.isrc IN (SELECT isrc FROM invalid_mbids) THEN 'invalid'
        ELSE 'pending' END AS stage,
    count(*) AS play_count,
    count(DISTINCT plays.track_id) AS track_count,
    count(*) / (SELECT count(*) FROM plays) AS play_share
FROM plays LEFT JOIN song_data USING (track_id) LEFT JOIN audio_features USING (isrc)
GROUP BY stage
