-- uses: added_songs
SELECT artist_id, artist_name, NULL::VARCHAR AS artist_genre
FROM added_songs ANTI JOIN artist_data USING (artist_id)
WHERE artist_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY instant, poll_id, item_pos) = 1
