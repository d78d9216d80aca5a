-- uses: hour_scores
SELECT * EXCLUDE (listener_id) FROM hour_scores WHERE listener_id IS NULL
