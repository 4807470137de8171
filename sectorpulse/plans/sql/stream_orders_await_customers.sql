SELECT order_id, waiting.customer_id, record_id,
       CASE WHEN record_id IS NOT NULL THEN greatest(epoch_us(landed_at) - epoch_us(enqueued_at), 0) END AS wait_micros
FROM (SELECT * FROM orders ANTI JOIN customer_master USING (customer_id) WHERE customer_id <> '') AS waiting
LEFT JOIN cleansed_raw ON cleansed_raw.customer_id = waiting.customer_id AND landed_at <= enqueued_at + INTERVAL 7 DAY
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, record_id) = 1
