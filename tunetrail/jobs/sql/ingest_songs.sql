-- uses: added_songs
SELECT track_id, song_name, featured_artists, album_name, release_date, duration_sec, artist_id, track_url, isrc
FROM added_songs
