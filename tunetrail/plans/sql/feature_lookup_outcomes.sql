-- uses: decided_features
SELECT * REPLACE (coalesce(outcome, 'retry') AS outcome)
FROM (SELECT DISTINCT mbid FROM feature_responses)
LEFT JOIN decided_features USING (mbid)
