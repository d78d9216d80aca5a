-- The items with a track and a readable time, and whether they lie past their listener's mark.
-- uses: page_items, marks
SELECT *, coalesce(instant > mark, true) AS is_new
FROM page_items LEFT JOIN marks USING (listener_id)
WHERE track_id <> '' AND instant IS NOT NULL
