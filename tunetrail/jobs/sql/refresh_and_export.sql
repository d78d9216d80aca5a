-- Each stage sees the tables as the stage before it left them.
WITH all_plays AS (SELECT * FROM plays UNION ALL SELECT * FROM (${ingest_plays})),
    all_songs AS (SELECT * FROM song_data UNION ALL SELECT * FROM (${ingest_songs})),
    all_artists AS (SELECT * FROM artist_data UNION ALL SELECT * FROM (${ingest_artists})),
    all_genres AS (SELECT * FROM genres UNION ALL SELECT * FROM (${ingest_genres}))
SELECT * FROM (
    WITH plays AS (SELECT * FROM all_plays),
        song_data AS (SELECT * FROM all_songs),
        artist_data AS (SELECT * FROM all_artists),
        genres AS (SELECT * FROM all_genres),
        all_features AS (SELECT * FROM audio_features UNION ALL SELECT * FROM (${enrich_audio_features}))
    SELECT * FROM (WITH audio_features AS (SELECT * FROM all_features) SELECT * FROM (${hourly_profile}))
)
