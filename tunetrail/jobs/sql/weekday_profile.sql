-- uses: timed_plays, scored_tracks
SELECT dayofweek(TRY_CAST(played_at[:10] AS DATE))::INTEGER AS weekday, count(*) AS entries
FROM timed_plays JOIN scored_tracks USING (track_id)
GROUP BY weekday
