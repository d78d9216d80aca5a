-- uses: page_items, marks
WITH known AS (
    SELECT poll_id, listener_id, coalesce(len(items), 0)::INTEGER AS item_count, earliest,
        greatest(mark, max(latest) OVER (
            PARTITION BY listener_id ORDER BY polled_at, poll_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )) AS known_until
    FROM distinct_pages
    LEFT JOIN (
        SELECT poll_id, min(instant) AS earliest, max(instant) AS latest FROM page_items GROUP BY poll_id
    ) USING (poll_id)
    LEFT JOIN marks USING (listener_id)
)
SELECT poll_id, listener_id, item_count, known_until,
    (
        SELECT count(instant) FROM page_items
        WHERE page_items.poll_id = known.poll_id AND coalesce(instant > known_until, true)
    )::INTEGER AS fresh_items,
    CASE WHEN item_count >= 50 AND earliest > known_until
        THEN (epoch_us(earliest) - epoch_us(known_until)) // 1000000 END AS gap_sec
FROM known
