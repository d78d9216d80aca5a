SELECT
    CASE WHEN regexp_full_match(release_date, '\d{4}(-\d\d(-\d\d)?)?') AND release_date[:4] <> '0000'
        THEN release_date[:3] || '0s' ELSE 'unknown' END AS release_decade,
    count(*) AS play_count, count(DISTINCT track_id) AS track_count,
    count(DISTINCT nullif(artist_id, '')) AS artist_count, coalesce(sum(duration_sec), 0)::BIGINT AS listened_sec
FROM plays JOIN song_data USING (track_id)
GROUP BY release_decade
