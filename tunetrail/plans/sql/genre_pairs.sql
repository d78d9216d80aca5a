WITH sized AS (SELECT *, count(*) OVER (PARTITION BY genre) AS artists FROM (SELECT DISTINCT * FROM genres))
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS artist_count,
    count(*) * (SELECT count(DISTINCT artist_id) FROM genres) / (a.artists * b.artists) AS lift
FROM sized AS a JOIN sized AS b ON a.artist_id = b.artist_id AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.artists, b.artists
