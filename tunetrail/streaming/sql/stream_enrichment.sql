-- uses: decided_recordings, decided_features
SELECT isrc, mbid, coalesce(decided_features.outcome, 'waiting') AS outcome, danceability, timbre
FROM decided_recordings LEFT JOIN decided_features USING (mbid)
WHERE decided_recordings.outcome = 'resolved'
