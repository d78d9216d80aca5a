-- uses: genre_votes
SELECT hour_of_day, genre, count(*) AS play_count,
    row_number() OVER (PARTITION BY hour_of_day ORDER BY count(*) DESC, genre)::INTEGER AS genre_rank
FROM genre_votes
GROUP BY hour_of_day, genre
