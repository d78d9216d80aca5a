-- uses: timed_plays
WITH streaks AS (
    SELECT listener_id, count(*) AS dates, min(play_date) AS first_date, max(play_date) AS last_date
    FROM (
        SELECT *, play_date - row_number() OVER (PARTITION BY listener_id ORDER BY play_date)::INTEGER AS streak
        FROM (SELECT DISTINCT listener_id, instant::DATE AS play_date FROM timed_plays)
    )
    GROUP BY listener_id, streak
)
SELECT listener_id, sum(dates)::INTEGER AS active_days, count(*)::INTEGER AS streak_count,
    max(dates)::INTEGER AS longest_days, first(first_date ORDER BY dates DESC, first_date) AS longest_start,
    max(last_date) AS last_active
FROM streaks
GROUP BY listener_id
