-- uses: added_songs, catalog_entries
SELECT artist_id, genre
FROM (SELECT artist_id, unnest(listed) AS genre FROM catalog_entries WHERE recency = 1 AND artist_id <> '')
WHERE genre IS NOT NULL
    AND artist_id IN (SELECT artist_id FROM usable_items SEMI JOIN loaded_items USING (listener_id))
    AND artist_id IN (SELECT artist_id FROM artist_data UNION SELECT artist_id FROM added_songs)
EXCEPT SELECT artist_id, genre FROM genres
