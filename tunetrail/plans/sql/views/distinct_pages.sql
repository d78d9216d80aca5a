-- The landed pages without their copies.
SELECT poll_id, listener_id, make_timestamp(epoch_us(polled_at)) AS polled_at, items
FROM recent_plays
QUALIFY row_number() OVER (PARTITION BY poll_id) = 1
