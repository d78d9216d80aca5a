-- Every item of the distinct pages, flattened.
-- uses: distinct_pages
SELECT
    poll_id, listener_id, polled_at, CAST(place - 1 AS INTEGER) AS item_pos, item.played_at AS played_at,
    CASE WHEN item.played_at NOT LIKE '0000%' AND regexp_full_match(
        item.played_at,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
        THEN make_timestamp(epoch_us(TRY_CAST(item.played_at AS TIMESTAMPTZ))) END AS instant,
    item.track.id AS track_id,
    item.track.name AS song_name,
    CASE WHEN len(item.track.artists) > 0 THEN item.track.artists[1].id ELSE '' END AS artist_id,
    CASE WHEN len(item.track.artists) > 0 THEN item.track.artists[1].name ELSE '' END AS artist_name,
    item.track.artists AS artists,
    coalesce(array_to_string([a.name FOR a IN item.track.artists[2:]], ', '), '') AS featured_artists,
    item.track.album.name AS album_name,
    item.track.album.release_date AS release_date,
    CAST(round_even(coalesce(item.track.duration_ms, 0) / 1000, 0) AS INTEGER) AS duration_sec,
    item.track.external_urls.web AS track_url,
    item.track.external_ids.isrc AS isrc
FROM (
    SELECT poll_id, listener_id, polled_at, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM distinct_pages
)
