SELECT table_name, rows_before, rows_before + added AS rows_after, keys_before + added AS distinct_keys
FROM (
    SELECT 'plays' AS table_name, count(*) AS rows_before, count(DISTINCT (listener_id, played_at)) AS keys_before,
        (SELECT count(*) FROM (${ingest_plays})) AS added
    FROM plays
    UNION ALL
    SELECT 'song_data', count(*), count(DISTINCT track_id), (SELECT count(*) FROM (${ingest_songs}))
    FROM song_data
    UNION ALL
    SELECT 'artist_data', count(*), count(DISTINCT artist_id), (SELECT count(*) FROM (${ingest_artists}))
    FROM artist_data
    UNION ALL
    SELECT 'genres', count(*), count(DISTINCT (artist_id, genre)), (SELECT count(*) FROM (${ingest_genres}))
    FROM genres
)
