-- uses: timed_plays
WITH baskets AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY listener_id, instant::DATE) AS basket, artist_id
    FROM timed_plays JOIN song_data USING (track_id)
    WHERE artist_id <> ''
), pairs AS (
    SELECT basket, a.artist_id AS artist_a, b.artist_id AS artist_b
    FROM baskets AS a JOIN baskets AS b USING (basket)
    WHERE a.artist_id < b.artist_id
)
SELECT artist_a, artist_b, artist_c, count(*) AS basket_count,
    count(*) / (SELECT max(basket) FROM baskets) AS support
FROM (
    SELECT artist_a, artist_b, '' AS artist_c FROM pairs
    UNION ALL
    SELECT artist_a, artist_b, artist_id FROM pairs JOIN baskets USING (basket) WHERE artist_id > artist_b
)
GROUP BY artist_a, artist_b, artist_c
HAVING count(*) >= 20
