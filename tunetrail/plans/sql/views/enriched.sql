-- Each pending ISRC that an enrichment settles, with the table that takes it.
-- uses: claimed, decided_features
SELECT 'audio_features' AS target, isrc, mbid
FROM claimed JOIN decided_features USING (mbid)
WHERE status <> 404 AND isrc <> '' AND mbid NOT IN (SELECT mbid FROM audio_features)
UNION ALL
SELECT 'failed_isrcs', isrc, NULL
FROM pending JOIN decided_recordings USING (isrc)
WHERE outcome = 'failed'
UNION ALL
SELECT 'invalid_mbids', isrc, mbid
FROM claimed JOIN decided_features USING (mbid)
WHERE status = 404 AND mbid NOT IN (SELECT mbid FROM invalid_mbids)
