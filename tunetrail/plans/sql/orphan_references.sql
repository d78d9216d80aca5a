SELECT child_column, missing_key, count(*) AS row_count
FROM (
    SELECT 'plays.track_id' AS child_column, track_id AS missing_key FROM plays ANTI JOIN song_data USING (track_id)
    UNION ALL SELECT 'song_data.artist_id', artist_id FROM song_data ANTI JOIN artist_data USING (artist_id)
    UNION ALL SELECT 'genres.artist_id', artist_id FROM genres ANTI JOIN artist_data USING (artist_id)
    UNION ALL SELECT 'audio_features.isrc', isrc FROM audio_features ANTI JOIN song_data USING (isrc)
    UNION ALL SELECT 'failed_isrcs.isrc', isrc FROM failed_isrcs ANTI JOIN song_data USING (isrc)
    UNION ALL SELECT 'invalid_mbids.isrc', isrc FROM invalid_mbids ANTI JOIN song_data USING (isrc)
)
WHERE missing_key IS NOT NULL
GROUP BY child_column, missing_key
