-- uses: enriched
SELECT * EXCLUDE (target, outcome, status)
FROM enriched JOIN decided_features USING (mbid)
WHERE target = 'audio_features'
