-- Every entry of the distinct catalog requests; recency 1 is an artist's last.
SELECT request_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, entry.id AS artist_id,
    entry.genres AS listed,
    row_number() OVER (PARTITION BY entry.id ORDER BY fetched_at DESC, request_id DESC, place DESC) AS recency
FROM (
    SELECT request_id, fetched_at, unnest(artists) AS entry, generate_subscripts(artists, 1) AS place
    FROM (SELECT DISTINCT * FROM artist_catalog)
)
