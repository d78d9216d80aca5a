-- uses: timed_plays
WITH shares AS (
    SELECT month_start, genre, count(*) AS play_count,
        sum(weight) / sum(sum(weight)) OVER (PARTITION BY month_start) AS genre_share
    FROM (SELECT track_id, date_trunc('month', instant)::DATE AS month_start FROM timed_plays)
    JOIN song_data USING (track_id)
    JOIN (SELECT *, 1 / count(*) OVER (PARTITION BY artist_id) AS weight FROM genres) USING (artist_id)
    GROUP BY month_start, genre
)
SELECT shares.*, previous.genre_share AS previous_share
FROM shares
LEFT JOIN shares AS previous
    ON previous.genre = shares.genre AND previous.month_start = shares.month_start - INTERVAL 1 MONTH
