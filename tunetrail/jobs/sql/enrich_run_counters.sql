-- uses: enriched
WITH first_lookup AS (SELECT * FROM pending LEFT JOIN decided_recordings USING (isrc)),
    second_lookup AS (SELECT * FROM claimed LEFT JOIN decided_features USING (mbid))
SELECT
    (SELECT count(*) FROM first_lookup SEMI JOIN recording_responses USING (isrc)) AS isrcs_tried,
    (SELECT count(mbid) FROM first_lookup) AS isrcs_found,
    (SELECT count(*) FROM first_lookup WHERE outcome = 'failed') AS isrcs_failed,
    (SELECT count(*) FROM first_lookup WHERE outcome IS NULL) AS isrcs_waiting,
    (SELECT count(*) FROM second_lookup SEMI JOIN feature_responses USING (mbid)) AS mbids_tried,
    (SELECT count(*) FROM second_lookup WHERE status = 200) AS mbids_found,
    (SELECT count(*) FROM second_lookup WHERE status <> 200) AS mbids_failed,
    (SELECT count(*) FROM second_lookup WHERE status IS NULL) AS mbids_waiting,
    count(*) FILTER (target = 'audio_features') AS new_features,
    count(*) FILTER (target = 'failed_isrcs') AS new_failed_isrcs,
    count(*) FILTER (target = 'invalid_mbids') AS new_invalid_mbids
FROM enriched
