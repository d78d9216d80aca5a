-- uses: page_items, catalog_entries, recording_answers, feature_answers
WITH candidates (table_name, a, b) AS (
    SELECT 'plays', listener_id::VARCHAR, played_at FROM page_items
    UNION ALL SELECT 'song_data', track_id, '' FROM page_items
    UNION ALL SELECT 'artist_data', artists[1].id, '' FROM page_items
    UNION ALL SELECT 'genres', artist_id, unnest(listed) FROM catalog_entries
    UNION ALL SELECT 'audio_features', mbid, '' FROM feature_answers WHERE status = 200
    UNION ALL SELECT 'invalid_mbids', mbid, '' FROM feature_answers WHERE status = 404
    UNION ALL SELECT 'failed_isrcs', isrc, '' FROM recording_answers WHERE status NOT IN (200, 429)
), kept (table_name, a, b) AS (
    SELECT 'plays', listener_id::VARCHAR, played_at FROM plays
    UNION ALL SELECT 'song_data', track_id, '' FROM song_data
    UNION ALL SELECT 'artist_data', artist_id, '' FROM artist_data
    UNION ALL SELECT DISTINCT 'genres', artist_id, genre FROM genres
    UNION ALL SELECT 'audio_features', mbid, '' FROM audio_features
    UNION ALL SELECT 'invalid_mbids', mbid, '' FROM invalid_mbids
    UNION ALL SELECT 'failed_isrcs', isrc, '' FROM failed_isrcs
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS candidate_rows,
    coalesce(sum(copies) FILTER (a IS NULL OR b IS NULL), 0)::BIGINT AS null_key_rows,
    count(a || b) FILTER (copies > 1) AS repeated_keys, count(kept.a) AS stored_keys
FROM (
    SELECT unnest(['plays', 'song_data', 'artist_data', 'genres', 'audio_features', 'failed_isrcs', 'invalid_mbids'])
        AS table_name
)
LEFT JOIN (SELECT *, count(*) AS copies FROM candidates GROUP BY ALL) USING (table_name)
LEFT JOIN kept USING (table_name, a, b)
GROUP BY table_name
