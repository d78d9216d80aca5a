-- The earliest loaded item of each track that is not stored.
-- uses: loaded_items
SELECT * FROM loaded_items ANTI JOIN song_data USING (track_id)
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY instant, poll_id, item_pos) = 1
