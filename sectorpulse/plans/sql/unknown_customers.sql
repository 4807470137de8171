SELECT *, customer_id IN (SELECT customer_id FROM cleansed_raw) AS in_raw_zone
FROM (
    SELECT coalesce(customer_id, '') AS customer_id, count(*) AS order_count,
           coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount,
           min(enqueued_at) AS first_enqueued_at, max(enqueued_at) AS last_enqueued_at
    FROM orders ANTI JOIN customer_master USING (customer_id) GROUP BY 1
)
