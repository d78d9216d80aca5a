-- uses: hour_scores, genre_votes
SELECT listener_id, hour_of_day, brightness_score, danceability_score, genre AS most_common_genre, male_score,
    entries
FROM hour_scores
LEFT JOIN (
    SELECT listener_id, hour_of_day, genre FROM genre_votes GROUP BY listener_id, hour_of_day, genre
    QUALIFY row_number() OVER (PARTITION BY listener_id, hour_of_day ORDER BY count(*) DESC, genre) = 1
) USING (listener_id, hour_of_day)
WHERE listener_id IS NOT NULL
