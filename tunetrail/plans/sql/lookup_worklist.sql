-- uses: decided_recordings, decided_features
WITH waiting AS (SELECT * FROM (${pending_isrcs}) LEFT JOIN decided_recordings USING (isrc))
SELECT 'recording' AS service, isrc AS lookup_key,
    (SELECT count(*) FROM recording_answers WHERE isrc = waiting.isrc) AS attempts, play_count
FROM waiting
WHERE outcome IS NULL
UNION ALL
SELECT 'feature', mbid, (SELECT count(*) FROM feature_answers WHERE mbid = waiting.mbid), sum(play_count)::BIGINT
FROM waiting ANTI JOIN decided_features USING (mbid)
WHERE mbid IS NOT NULL
GROUP BY mbid
