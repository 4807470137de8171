SELECT order_id, count(*) AS delivery_count, count(DISTINCT payload) AS payload_count,
       count(DISTINCT partition_id) AS partition_count, min(enqueued_at) AS first_enqueued_at,
       max(enqueued_at) AS last_enqueued_at, min(amount) AS min_amount, max(amount) AS max_amount
FROM valid_messages GROUP BY order_id HAVING count(*) > 1
