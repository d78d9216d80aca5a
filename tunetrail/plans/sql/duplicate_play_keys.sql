-- uses: usable_items
SELECT listener_id, played_at, count(DISTINCT poll_id) AS page_count, max(in_page) AS max_in_page,
    count(DISTINCT track_id) AS track_count, bool_and(is_new) AS blocks_load
FROM (SELECT *, count(*) OVER (PARTITION BY poll_id, played_at) AS in_page FROM usable_items)
GROUP BY listener_id, played_at
HAVING max_in_page > 1 OR track_count > 1
