-- uses: page_items
SELECT poll_id, item_pos, listener_id, played_at, instant AS played_instant, song_name, artist_name,
    featured_artists, album_name, release_date, duration_sec, track_id, artist_id, track_url, isrc
FROM page_items
WHERE track_id <> ''
