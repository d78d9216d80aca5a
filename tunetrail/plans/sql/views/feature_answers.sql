-- The distinct feature responses; document is the body of a 200 if that is a JSON object.
SELECT *, status <> 429 AND (status <> 200 OR document IS NOT NULL) AS conclusive
FROM (
    SELECT DISTINCT response_id, mbid, status, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
        CASE WHEN status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body END AS document
    FROM feature_responses
)
