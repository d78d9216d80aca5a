-- uses: timed_plays
SELECT listener_id, max(instant) AS mark FROM timed_plays GROUP BY listener_id
