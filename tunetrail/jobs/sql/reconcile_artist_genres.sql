WITH tokens AS (
    SELECT artist_id,
        regexp_replace(unnest(string_split(artist_genre, ',')), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
            AS genre
    FROM artist_data
), merged AS (
    SELECT *, false AS added FROM genres
    UNION
    SELECT *, true FROM (SELECT * FROM tokens WHERE genre <> '' EXCEPT SELECT * FROM genres)
)
SELECT artist_id, coalesce(string_agg(genre, ', ' ORDER BY genre), '') AS artist_genre,
    count(genre)::INTEGER AS genre_count, (count(*) FILTER (added))::INTEGER AS pairs_added
FROM artist_data LEFT JOIN merged USING (artist_id)
GROUP BY artist_id
