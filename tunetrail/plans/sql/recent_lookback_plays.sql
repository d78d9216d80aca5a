-- uses: usable_items
SELECT listener_id,
    row_number() OVER (PARTITION BY listener_id ORDER BY instant DESC, played_at, track_id)::INTEGER AS recency_rank,
    played_at, track_id, floor(epoch_us(last_poll - INTERVAL 24 HOUR) / 1000)::BIGINT AS after_ms
FROM (SELECT DISTINCT listener_id, played_at, instant, track_id FROM usable_items)
JOIN (SELECT listener_id, max(polled_at) AS last_poll FROM distinct_pages GROUP BY listener_id) USING (listener_id)
WHERE instant > last_poll - INTERVAL 24 HOUR AND instant <= last_poll
QUALIFY recency_rank <= 50
