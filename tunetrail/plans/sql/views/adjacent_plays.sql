-- Each readable play with the track of the listener's next one and the microseconds until it.
-- uses: timed_plays
SELECT track_id, lead(track_id) OVER history AS next_track_id,
    epoch_us(lead(instant) OVER history) - epoch_us(instant) AS gap_us
FROM timed_plays
WINDOW history AS (PARTITION BY listener_id ORDER BY instant, played_at)
