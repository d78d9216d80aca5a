-- Each ISRC's earliest conclusive response.
-- uses: recording_answers
SELECT isrc, status, mbid,
    CASE WHEN coalesce(json_array_length(document, '$.recordings'), 0) = 0 THEN 'failed'
        WHEN mbid IS NULL THEN 'no_id' ELSE 'resolved' END AS outcome
FROM recording_answers
WHERE conclusive
QUALIFY row_number() OVER (PARTITION BY isrc ORDER BY fetched_at, response_id) = 1
