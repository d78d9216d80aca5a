-- The rounded scores per listener and hour, and per hour for all listeners under a null listener_id.
-- Scaling the sum before the division keeps a mean that lies on a half exact.
-- uses: timed_plays, scored_tracks
SELECT listener_id, (hour + 2) % 24 AS hour_of_day,
    round(100 * sum(bright) / count(*))::BIGINT / 100 AS brightness_score,
    round(100 * sum(danceable) / count(*))::BIGINT / 100 AS danceability_score,
    round(100 * sum(male) / count(male))::BIGINT / 100 AS male_score,
    count(*) AS entries
FROM timed_plays JOIN scored_tracks USING (track_id)
GROUP BY GROUPING SETS ((hour, listener_id), (hour))
