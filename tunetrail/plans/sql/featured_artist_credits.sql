WITH played AS (
    SELECT track_id, artist_name, featured_artists
    FROM plays JOIN song_data USING (track_id) LEFT JOIN artist_data USING (artist_id)
), credits AS (
    SELECT track_id, artist_name AS credited_name, true AS leads FROM played
    UNION ALL
    SELECT track_id, guest, false
    FROM (SELECT *, unnest(list_distinct(string_split(featured_artists, ', '))) AS guest FROM played)
    WHERE guest IS DISTINCT FROM artist_name
)
SELECT credited_name, count(*) FILTER (leads) AS lead_plays, count(*) FILTER (NOT leads) AS featured_plays,
    count(DISTINCT track_id) FILTER (NOT leads) AS featured_tracks
FROM credits
WHERE credited_name <> ''
GROUP BY credited_name
