-- uses: feature_answers
WITH flattened AS (
    SELECT mbid,
        document ->> '$.highlevel.danceability.value' AS danceability,
        document ->> '$.highlevel.voice_instrumental.value' AS instrumentality,
        (document ->> '$.highlevel.voice_instrumental.probability')::DOUBLE::FLOAT AS instrumentality_prob,
        document ->> '$.highlevel.gender.value' AS gender,
        (document ->> '$.highlevel.gender.probability')::DOUBLE::FLOAT AS gender_prob,
        document ->> '$.highlevel.timbre.value' AS timbre,
        document ->> '$.highlevel.tonal_atonal.value' AS tonality
    FROM feature_answers
    WHERE document IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mbid ORDER BY fetched_at, response_id) = 1
), found AS (
    SELECT * FROM flattened EXCEPT SELECT * FROM flattened WHERE COLUMNS(* EXCLUDE mbid) IS NULL
), candidates AS (
    SELECT * FROM (
        SELECT isrc, mbid, 'failed_isrcs' AS recovered_from FROM (${retry_failed_isrcs}) WHERE outcome = 'released'
        UNION ALL SELECT isrc, mbid, 'invalid_mbids' FROM invalid_mbids
    )
    WHERE isrc <> ''
    QUALIFY row_number() OVER (PARTITION BY isrc ORDER BY recovered_from, mbid DESC) = 1
), taken AS (
    SELECT * FROM candidates
    WHERE isrc NOT IN (SELECT isrc FROM audio_features) AND mbid NOT IN (SELECT mbid FROM audio_features)
    QUALIFY isrc = max(isrc) OVER (PARTITION BY mbid)
    UNION ALL
    SELECT isrc, mbid, 'audio_features' FROM audio_features WHERE COLUMNS(* EXCLUDE (isrc, mbid)) IS NULL
)
SELECT * FROM taken JOIN found USING (mbid)
