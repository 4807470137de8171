SELECT partition_id, enqueued_at AS silent_from,
       coalesce(lead(enqueued_at) OVER in_time, max(enqueued_at) OVER ()) AS silent_to,
       epoch_us(silent_to) - epoch_us(silent_from) AS silent_micros, lead(enqueued_at) OVER in_time IS NULL AS is_open
FROM order_messages WINDOW in_time AS (PARTITION BY partition_id ORDER BY enqueued_at, offset_no)
QUALIFY silent_micros > 900000000
