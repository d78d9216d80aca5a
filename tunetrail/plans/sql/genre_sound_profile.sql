-- uses: scored_tracks
SELECT genre, count(*) AS entries, count(DISTINCT isrc) AS recordings, avg(danceable) AS danceability_score,
    avg(bright) AS brightness_score, avg(instrumental) AS instrumental_score, avg(tonal) AS tonal_score,
    avg(male) AS male_score
FROM plays JOIN scored_tracks USING (track_id) JOIN genres USING (artist_id)
GROUP BY genre
