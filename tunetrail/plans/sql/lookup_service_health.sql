-- uses: recording_answers, feature_answers
SELECT service, fetched_at::DATE AS fetch_date, count(*) AS responses, count(DISTINCT asked) AS key_count,
    count(document) AS good,
    count(*) FILTER (status = 200 AND document IS NULL) AS broken,
    count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (status = 404) AS not_found,
    count(*) FILTER (status NOT IN (200, 404, 429)) AS other_errors
FROM (
    SELECT 'recording' AS service, isrc AS asked, fetched_at, status, document FROM recording_answers
    UNION ALL
    SELECT 'feature', mbid, fetched_at, status, document FROM feature_answers
)
GROUP BY service, fetch_date
