SELECT sent.enqueued_at::DATE AS arrival_date, count(*) AS message_count, count(loaded.order_id) AS new_order_count,
       count(valid.order_id) - count(loaded.order_id) AS repeat_count, count(*) - count(valid.order_id) AS invalid_count
FROM order_messages AS sent
LEFT JOIN valid_messages AS valid USING (partition_id, offset_no)
LEFT JOIN message_orders AS loaded USING (partition_id, offset_no)
GROUP BY 1
