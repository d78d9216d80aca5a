-- uses: timed_plays
SELECT weekday::INTEGER AS weekday, local_hour::INTEGER AS local_hour, count(listener_id) AS play_count,
    count(DISTINCT listener_id) AS listener_count, coalesce(sum(duration_sec), 0)::BIGINT AS listened_sec
FROM (SELECT range // 24 AS weekday, range % 24 AS local_hour FROM range(168))
LEFT JOIN (
    SELECT listener_id, duration_sec, timezone('Europe/Berlin', timezone('UTC', instant)) AS clock,
        dayofweek(clock) AS weekday, hour(clock) AS local_hour
    FROM timed_plays LEFT JOIN song_data USING (track_id)
) USING (weekday, local_hour)
GROUP BY weekday, local_hour
