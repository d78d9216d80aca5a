-- uses: usable_items
SELECT instant::DATE AS play_date, count(*) AS play_count, count(*) FILTER (added) AS added_plays,
    count(DISTINCT listener_id) AS listener_count, count(DISTINCT track_id) AS track_count
FROM (
    SELECT listener_id, instant, track_id, false AS added FROM timed_plays
    UNION ALL
    SELECT listener_id, instant, min(track_id), true
    FROM usable_items ANTI JOIN plays USING (listener_id, played_at)
    GROUP BY listener_id, played_at, instant
)
GROUP BY play_date
