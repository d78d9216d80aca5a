-- uses: timed_plays
SELECT ['listener_month', 'listener', 'month', 'total'][grouping(listener_id, month_start) + 1] AS grain,
    listener_id, month_start, count(*) AS play_count, coalesce(sum(duration_sec), 0)::BIGINT AS listened_sec,
    count(DISTINCT track_id) AS track_count, count(DISTINCT nullif(artist_id, '')) AS artist_count,
    count(DISTINCT instant::DATE) AS active_days
FROM (SELECT *, date_trunc('month', instant)::DATE AS month_start FROM timed_plays)
LEFT JOIN song_data USING (track_id)
GROUP BY CUBE (listener_id, month_start)
HAVING count(*) > 0
