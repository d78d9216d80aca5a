-- Each MBID's earliest conclusive response, flattened.
-- uses: feature_answers
SELECT mbid, CASE status WHEN 200 THEN 'data' WHEN 404 THEN 'invalid' ELSE 'error' END AS outcome, status,
    document ->> '$.highlevel.danceability.value' AS danceability,
    document ->> '$.highlevel.voice_instrumental.value' AS instrumentality,
    (document ->> '$.highlevel.voice_instrumental.probability')::DOUBLE::FLOAT AS instrumentality_prob,
    document ->> '$.highlevel.gender.value' AS gender,
    (document ->> '$.highlevel.gender.probability')::DOUBLE::FLOAT AS gender_prob,
    document ->> '$.highlevel.timbre.value' AS timbre,
    document ->> '$.highlevel.tonal_atonal.value' AS tonality
FROM feature_answers
WHERE conclusive
QUALIFY row_number() OVER (PARTITION BY mbid ORDER BY fetched_at, response_id) = 1
