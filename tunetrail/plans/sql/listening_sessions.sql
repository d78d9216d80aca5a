-- uses: timed_plays
WITH flagged AS (
    SELECT *, coalesce(
        instant > lag(instant) OVER (PARTITION BY listener_id ORDER BY instant, played_at) + INTERVAL 30 MINUTE, true
    ) AS opens
    FROM timed_plays LEFT JOIN song_data USING (track_id)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY listener_id ORDER BY instant, played_at)::INTEGER AS session_no
    FROM flagged
)
SELECT listener_id, session_no, min(instant) AS started_at, max(instant) AS ended_at, count(*) AS play_count,
    count(DISTINCT nullif(artist_id, '')) AS artist_count, coalesce(sum(duration_sec), 0)::BIGINT AS listened_sec
FROM numbered
GROUP BY listener_id, session_no
