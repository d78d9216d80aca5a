-- One row per readable play and genre of its artist: the tokens of the genre text, or else the genre rows.
-- uses: timed_plays
SELECT listener_id, (hour + 2) % 24 AS hour_of_day, genre
FROM timed_plays
JOIN song_data USING (track_id)
JOIN (
    SELECT artist_id, unnest(regexp_split_to_array(artist_genre, ',[\t-\r\x{85}\p{Z}]*')) AS genre
    FROM artist_data WHERE artist_genre <> ''
    UNION ALL
    SELECT artist_id, genre FROM genres JOIN artist_data USING (artist_id) WHERE coalesce(artist_genre, '') = ''
) USING (artist_id)
