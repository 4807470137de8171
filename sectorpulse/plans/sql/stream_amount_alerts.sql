SELECT order_id, customer_id, enqueued_at, amount, count(*) OVER past AS history_orders,
       avg(amount) OVER past AS history_avg
FROM orders WHERE customer_id IS NOT NULL AND isfinite(amount)
WINDOW past AS (
    PARTITION BY customer_id ORDER BY enqueued_at
    RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY history_orders >= 5 AND history_avg > 0 AND amount > 5 * history_avg
