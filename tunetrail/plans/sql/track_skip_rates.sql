-- uses: adjacent_plays
SELECT track_id, count(*) AS judged_plays, count(*) FILTER (gap_us < duration_sec::BIGINT * 500000) AS skipped_plays,
    skipped_plays / judged_plays AS skip_rate
FROM adjacent_plays JOIN song_data USING (track_id)
WHERE duration_sec > 0 AND gap_us IS NOT NULL
GROUP BY track_id
