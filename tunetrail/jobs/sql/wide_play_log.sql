SELECT * EXCLUDE (listed) REPLACE (coalesce(nullif(artist_genre, ''), listed, artist_genre) AS artist_genre)
FROM plays
JOIN song_data USING (track_id)
JOIN artist_data USING (artist_id)
JOIN audio_features USING (isrc)
LEFT JOIN (
    SELECT artist_id, string_agg(genre, ', ' ORDER BY genre) AS listed FROM genres GROUP BY artist_id
) USING (artist_id)
