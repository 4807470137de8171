SELECT order_id, customer_id, lag(order_id) OVER alike AS previous_order_id,
       epoch_us(ordered_at) - lag(epoch_us(ordered_at)) OVER alike AS gap_micros
FROM orders WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL AND len(order_lines) > 0
WINDOW alike AS (
    PARTITION BY customer_id, [(line.product_id, line.volume, line.price) FOR line IN order_lines]
    ORDER BY ordered_at, order_id
)
QUALIFY gap_micros <= 60000000
