-- uses: hour_scores, genre_votes
SELECT hour_of_day, brightness_score, danceability_score, genre AS most_common_genre, male_score, entries
FROM hour_scores
LEFT JOIN (
    SELECT hour_of_day, genre FROM genre_votes GROUP BY hour_of_day, genre
    QUALIFY row_number() OVER (PARTITION BY hour_of_day ORDER BY count(*) DESC, genre) = 1
) USING (hour_of_day)
WHERE listener_id IS NULL
