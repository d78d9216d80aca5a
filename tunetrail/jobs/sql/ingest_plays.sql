-- uses: loaded_items
SELECT DISTINCT listener_id, played_at, track_id FROM loaded_items
