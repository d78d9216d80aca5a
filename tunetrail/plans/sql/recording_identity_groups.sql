-- uses: recording_answers
WITH RECURSIVE links AS (
    SELECT * FROM (
        SELECT isrc, unnest(document ->> '$.recordings[*].id') AS mbid FROM recording_answers
        UNION SELECT isrc, mbid FROM audio_features
        UNION SELECT isrc, mbid FROM invalid_mbids
    )
    WHERE isrc <> '' AND mbid <> ''
), reachable AS (
    SELECT isrc, isrc AS origin FROM links
    UNION
    SELECT there.isrc, origin
    FROM reachable JOIN links AS here USING (isrc) JOIN links AS there USING (mbid)
), grouped AS (
    SELECT isrc, min(origin) AS group_isrc FROM reachable GROUP BY isrc
)
SELECT * FROM grouped JOIN (
    SELECT group_isrc, count(DISTINCT isrc) AS isrc_count, count(DISTINCT mbid) AS mbid_count
    FROM grouped JOIN links USING (isrc)
    GROUP BY group_isrc
) USING (group_isrc)
