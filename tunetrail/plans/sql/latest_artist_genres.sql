-- uses: catalog_entries
SELECT artist_id, fetched_at, coalesce(len(list_distinct(listed)), 0)::INTEGER AS genre_count,
    coalesce(array_to_string(list_sort(list_distinct(listed)), ', '), '') AS genre_text,
    count(DISTINCT request_id) OVER (PARTITION BY artist_id) AS request_count
FROM catalog_entries
WHERE artist_id <> ''
QUALIFY recency = 1
