-- uses: page_items
WITH merged AS (
    SELECT track_id, coalesce(polled.song_name, kept.song_name) AS song_name,
        coalesce(polled.album_name, kept.album_name) AS album_name,
        coalesce(polled.release_date, kept.release_date) AS release_date, coalesce(polled.isrc, kept.isrc) AS isrc
    FROM page_items AS polled LEFT JOIN song_data AS kept USING (track_id)
    WHERE track_id <> ''
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY polled_at DESC, poll_id DESC, item_pos) = 1
)
SELECT track_id,
    CASE WHEN track_id IN (SELECT track_id FROM song_data) THEN 'updated' ELSE 'inserted' END AS change_type,
    song_name, album_name, release_date, isrc
FROM (SELECT * FROM merged EXCEPT SELECT track_id, song_name, album_name, release_date, isrc FROM song_data)
