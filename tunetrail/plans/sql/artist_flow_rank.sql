-- uses: adjacent_plays
WITH RECURSIVE edges AS (
    SELECT here.artist_id AS source, there.artist_id AS target, count(*) AS weight,
        count(*) / sum(count(*)) OVER (PARTITION BY here.artist_id) AS part
    FROM adjacent_plays
    JOIN song_data AS here USING (track_id)
    JOIN song_data AS there ON there.track_id = next_track_id
    WHERE gap_us <= 1800000000 AND here.artist_id NOT IN ('', there.artist_id) AND there.artist_id <> ''
    GROUP BY here.artist_id, there.artist_id
), nodes AS (
    SELECT artist_id, sum(weight)::BIGINT AS in_weight, count(*) OVER () AS n, min(weight) > 0 AS dead_end
    FROM (SELECT target AS artist_id, weight FROM edges UNION ALL SELECT source, 0 FROM edges)
    GROUP BY artist_id
), ranks AS (
    SELECT 0 AS step, *, 1 / n AS flow_rank FROM nodes
    UNION ALL
    SELECT step + 1, artist_id, in_weight, n, dead_end,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(flow_rank * dead_end::INTEGER) OVER () / n)
    FROM ranks
    LEFT JOIN (
        SELECT target AS artist_id, sum(flow_rank * part) AS inflow
        FROM ranks JOIN edges ON source = artist_id
        GROUP BY target
    ) USING (artist_id)
    WHERE step < 20
)
SELECT artist_id, in_weight, flow_rank FROM ranks WHERE step = 20
