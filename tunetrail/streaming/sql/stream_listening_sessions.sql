-- uses: page_items
WITH flagged AS (
    SELECT *, coalesce(
        instant > lag(instant) OVER (PARTITION BY listener_id ORDER BY instant, played_at) + INTERVAL 30 MINUTE, true
    ) AS opens
    FROM (SELECT DISTINCT listener_id, played_at, instant FROM page_items WHERE track_id <> '' AND instant IS NOT NULL)
)
SELECT listener_id, min(instant) AS started_at, max(instant) AS ended_at, count(*) AS play_count
FROM (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY listener_id ORDER BY instant, played_at) AS session_no
    FROM flagged
)
GROUP BY listener_id, session_no
