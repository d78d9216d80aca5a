-- uses: claimed
SELECT resolved.isrc, mbid,
    CASE WHEN kept.mbid IS NOT NULL THEN 'stored' WHEN ledger.mbid IS NOT NULL THEN 'invalid' ELSE 'shared' END
        AS reason,
    CASE reason WHEN 'stored' THEN kept.isrc WHEN 'invalid' THEN ledger.isrc ELSE claimed.isrc END AS holder_isrc
FROM (SELECT * FROM pending JOIN decided_recordings USING (isrc)) AS resolved
JOIN claimed USING (mbid)
LEFT JOIN audio_features AS kept USING (mbid)
LEFT JOIN invalid_mbids AS ledger USING (mbid)
WHERE reason <> 'shared' OR claimed.isrc > resolved.isrc
