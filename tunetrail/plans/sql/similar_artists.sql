WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS listeners
    FROM (SELECT DISTINCT listener_id, artist_id FROM plays JOIN song_data USING (track_id) WHERE artist_id <> '')
), pairs AS (
    SELECT a.artist_id, b.artist_id AS other_artist_id, count(*) AS shared_listeners,
        count(*) / (a.listeners + b.listeners - count(*)) AS similarity
    FROM audiences AS a JOIN audiences AS b ON a.listener_id = b.listener_id AND a.artist_id <> b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.listeners, b.listeners
    HAVING count(*) >= 2
)
SELECT artist_id,
    row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, other_artist_id)::INTEGER AS similar_rank,
    other_artist_id, shared_listeners, similarity
FROM pairs
QUALIFY similar_rank <= 10
