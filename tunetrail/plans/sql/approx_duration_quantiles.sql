SELECT genre, count(*) AS play_count,
    min(duration_sec) FILTER (place >= 0.5::DOUBLE * total) AS p50_sec,
    min(duration_sec) FILTER (place >= 0.9::DOUBLE * total) AS p90_sec,
    min(duration_sec) FILTER (place >= 0.99::DOUBLE * total) AS p99_sec
FROM (
    SELECT genre, duration_sec, row_number() OVER (PARTITION BY genre ORDER BY duration_sec) AS place,
        count(*) OVER (PARTITION BY genre) AS total
    FROM plays JOIN song_data USING (track_id) JOIN genres USING (artist_id)
    WHERE duration_sec > 0
)
GROUP BY genre
