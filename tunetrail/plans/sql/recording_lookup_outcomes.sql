-- uses: decided_recordings
SELECT isrc, coalesce(outcome, 'retry') AS outcome, status, mbid, attempts
FROM (SELECT isrc, count(*) AS attempts FROM recording_answers GROUP BY isrc)
LEFT JOIN decided_recordings USING (isrc)
