-- uses: timed_plays, scored_tracks
SELECT dayofweek(TRY_CAST(played_at[:10] AS DATE))::INTEGER AS weekday,
    round(100 * sum(bright) / count(*))::BIGINT / 100 AS brightness_score,
    round(100 * sum(danceable) / count(*))::BIGINT / 100 AS danceability_score,
    round(100 * sum(male) / count(male))::BIGINT / 100 AS male_score,
    count(*) AS entries
FROM timed_plays JOIN scored_tracks USING (track_id)
GROUP BY weekday
