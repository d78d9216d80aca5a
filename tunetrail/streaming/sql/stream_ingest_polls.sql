-- Walks through each listener's pages one by one, carrying the mark that each page meets.
-- uses: usable_items
WITH RECURSIVE polled AS (
    SELECT *, count(*) OVER (PARTITION BY poll_id, played_at) > 1 AS repeats,
        dense_rank() OVER (PARTITION BY listener_id ORDER BY polled_at, poll_id) AS turn
    FROM usable_items
), walk AS (
    SELECT DISTINCT listener_id, 1 AS turn, coalesce(mark, TIMESTAMP '-infinity') AS reached FROM polled
    UNION ALL
    SELECT listener_id, walk.turn + 1,
        CASE WHEN bool_or(repeats AND instant > reached) THEN reached ELSE greatest(reached, max(instant)) END
    FROM walk JOIN polled USING (listener_id, turn)
    GROUP BY listener_id, walk.turn, reached
)
SELECT listener_id, played_at, track_id, poll_id
FROM walk JOIN polled USING (listener_id, turn)
WHERE instant > reached
QUALIFY NOT bool_or(repeats) OVER (PARTITION BY poll_id)
