-- uses: recording_answers
SELECT failed.isrc,
    CASE WHEN count(retry.mbid) > 0 THEN 'released' WHEN count(response_id) > 0 THEN 'failed_again'
        ELSE 'unchanged' END AS outcome,
    any_value(retry.mbid ORDER BY fetched_at, response_id) AS mbid,
    coalesce(max(fetched_at), failed.last_attempt) AS last_attempt
FROM failed_isrcs AS failed
LEFT JOIN recording_answers AS retry
    ON retry.isrc = failed.isrc AND conclusive AND coalesce(fetched_at > failed.last_attempt, true)
GROUP BY failed.isrc, failed.last_attempt
