-- uses: timed_plays
SELECT listener_id, coalesce(stored_plays, 0) AS stored_plays, instant AS mark_instant, played_at AS mark_text
FROM (SELECT listener_id FROM plays UNION SELECT listener_id FROM recent_plays)
LEFT JOIN (SELECT listener_id, count(*) AS stored_plays FROM plays GROUP BY listener_id) USING (listener_id)
LEFT JOIN (
    SELECT * FROM timed_plays
    QUALIFY row_number() OVER (PARTITION BY listener_id ORDER BY instant DESC, played_at DESC) = 1
) USING (listener_id)
