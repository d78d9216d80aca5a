-- uses: timed_plays
WITH chart AS (
    SELECT week_start,
        row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, isrc)::INTEGER AS chart_rank,
        isrc, first(song_name ORDER BY track_id) AS song_name, count(*) AS play_count,
        count(DISTINCT listener_id) AS listener_count, count(DISTINCT track_id) AS track_count
    FROM (SELECT *, date_trunc('week', instant)::DATE AS week_start FROM timed_plays)
    JOIN song_data USING (track_id)
    WHERE isrc <> ''
    GROUP BY week_start, isrc
    QUALIFY chart_rank <= 100
)
SELECT chart.*, previous.chart_rank AS previous_rank
FROM chart
LEFT JOIN chart AS previous ON previous.isrc = chart.isrc AND previous.week_start = chart.week_start - 7
