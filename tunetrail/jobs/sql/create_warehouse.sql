WITH counted AS (
    SELECT 'plays' AS table_name, count(*) AS row_count, list_value(UNPACK(count(COLUMNS(*)))) AS filled FROM plays
    UNION ALL SELECT 'song_data', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM song_data
    UNION ALL SELECT 'artist_data', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM artist_data
    UNION ALL SELECT 'genres', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM genres
    UNION ALL SELECT 'audio_features', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM audio_features
    UNION ALL SELECT 'failed_isrcs', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM failed_isrcs
    UNION ALL SELECT 'invalid_mbids', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM invalid_mbids
)
SELECT table_name, column_name, ordinal_position AS column_pos, row_count,
    row_count - filled[ordinal_position] AS null_count
FROM counted JOIN information_schema.columns USING (table_name)
