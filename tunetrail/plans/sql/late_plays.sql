-- uses: usable_items
SELECT listener_id, played_at, track_id, min(polled_at) AS first_polled_at,
    min(epoch_us(mark) - epoch_us(instant)) // 1000 AS behind_ms
FROM usable_items ANTI JOIN plays USING (listener_id, played_at)
WHERE NOT is_new
GROUP BY listener_id, played_at, track_id
