-- uses: adjacent_plays
SELECT track_id,
    row_number() OVER (PARTITION BY track_id ORDER BY count(*) DESC, next_track_id)::INTEGER AS next_rank,
    next_track_id, count(*) AS transition_count,
    count(*) / sum(count(*)) OVER (PARTITION BY track_id) AS transition_share
FROM adjacent_plays
WHERE gap_us <= 1800000000 AND track_id <> '' AND next_track_id <> ''
GROUP BY track_id, next_track_id
QUALIFY next_rank <= 3
