-- Each MBID that pending ISRCs resolve to, with the greatest of them.
-- uses: pending, decided_recordings
SELECT mbid, max(isrc) AS isrc
FROM pending JOIN decided_recordings USING (isrc)
WHERE outcome = 'resolved'
GROUP BY mbid
