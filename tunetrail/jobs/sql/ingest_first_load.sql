-- uses: page_items, catalog_entries
WITH usable AS (
    SELECT * FROM page_items WHERE track_id <> '' AND instant IS NOT NULL
), failed AS (
    SELECT DISTINCT listener_id FROM usable
    GROUP BY listener_id, played_at
    HAVING count(*) > count(DISTINCT poll_id) OR count(DISTINCT track_id) > 1
), loaded AS (
    SELECT * FROM usable ANTI JOIN failed USING (listener_id)
), songs AS (
    SELECT * FROM loaded QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY instant, poll_id, item_pos) = 1
), landed AS (
    SELECT coalesce(sum(len(items)), 0)::BIGINT AS items_read FROM recent_plays
)
SELECT items_read,
    items_read - (SELECT count(*) FROM usable JOIN recent_plays USING (poll_id)) AS items_rejected,
    (SELECT count(*) FROM failed) AS listeners_failed,
    (SELECT count(DISTINCT (listener_id, played_at)) FROM loaded) AS new_plays,
    (SELECT count(*) FROM songs) AS new_songs,
    (SELECT count(DISTINCT artist_id) FROM songs) AS new_artists,
    (
        SELECT coalesce(sum(len(list_distinct(listed))), 0)::BIGINT
        FROM catalog_entries SEMI JOIN songs USING (artist_id)
        WHERE recency = 1 AND artist_id <> ''
    ) AS new_genres
FROM landed
