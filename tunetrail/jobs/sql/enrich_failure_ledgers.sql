-- uses: enriched
SELECT target AS ledger, isrc, mbid, TIMESTAMP '2024-04-15 00:00:00' AS last_attempt
FROM enriched
WHERE target <> 'audio_features'
