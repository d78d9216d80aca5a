-- Each wave carries all holdings so far, and the recursion ends with the first wave that adds none.
-- uses: page_items
WITH RECURSIVE listed AS (
    SELECT poll_id, item_pos, unnest(artists).id AS artist_id FROM page_items
), neighbours AS (
    SELECT DISTINCT a.artist_id, b.artist_id AS neighbour
    FROM listed AS a JOIN listed AS b USING (poll_id, item_pos)
    WHERE a.artist_id NOT IN ('', b.artist_id) AND b.artist_id <> ''
), holdings AS (
    SELECT DISTINCT 0 AS wave, artist_id, genre, 0 AS round_no, NULL::BIGINT AS votes FROM genres
    UNION ALL
    SELECT * FROM (
        SELECT wave + 1 AS wave, artist_id, genre, round_no, votes FROM holdings
        UNION ALL
        SELECT wave + 1, neighbours.artist_id, genre, wave + 1, count(*)
        FROM neighbours JOIN holdings ON holdings.artist_id = neighbour
        WHERE neighbours.artist_id NOT IN (SELECT artist_id FROM holdings)
        GROUP BY wave, neighbours.artist_id, genre
        QUALIFY row_number() OVER (PARTITION BY neighbours.artist_id ORDER BY count(*) DESC, genre) = 1
    )
    QUALIFY max(round_no) OVER () = wave
)
SELECT DISTINCT artist_id, genre, round_no, votes
FROM (SELECT artist_id FROM neighbours EXCEPT SELECT artist_id FROM genres)
LEFT JOIN holdings USING (artist_id)
