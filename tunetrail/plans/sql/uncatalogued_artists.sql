-- uses: page_items, catalog_entries
SELECT artist_id, count(DISTINCT track_id) AS track_count, min(polled_at) AS first_polled_at
FROM page_items ANTI JOIN catalog_entries USING (artist_id)
WHERE track_id <> '' AND instant IS NOT NULL AND artist_id <> ''
GROUP BY artist_id
