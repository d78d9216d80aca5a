-- uses: enriched
SELECT count(*) AS pending_before,
    count(*) FILTER (target = 'audio_features') AS new_features,
    count(*) FILTER (target = 'failed_isrcs') AS new_failed_isrcs,
    count(*) FILTER (target = 'invalid_mbids') AS new_invalid_mbids,
    count(*) FILTER (target IS NULL) AS pending_after
FROM pending LEFT JOIN enriched USING (isrc)
