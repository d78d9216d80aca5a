-- uses: usable_items
SELECT track_id, orphan_plays, poll_id IS NOT NULL AS repaired, song_name, isrc, duration_sec, artist_id,
    artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artist_data) AS artist_missing
FROM (
    SELECT track_id, count(*) AS orphan_plays FROM plays ANTI JOIN song_data USING (track_id)
    WHERE track_id <> ''
    GROUP BY track_id
)
LEFT JOIN (
    SELECT * FROM usable_items
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY instant, poll_id, item_pos) = 1
) USING (track_id)
