-- uses: page_items
SELECT DISTINCT listener_id, played_at, track_id, instant AS played_instant
FROM page_items
WHERE track_id <> '' AND instant IS NOT NULL
