WITH marked AS (
    SELECT *, ordered_at > lag(ordered_at) OVER (PARTITION BY customer_id ORDER BY ordered_at) + INTERVAL 30 MINUTE
               AS opens
    FROM orders WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
)
SELECT customer_id, min(ordered_at) AS session_start, max(ordered_at) AS session_end, count(*) AS order_count,
       coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY ordered_at) AS session_no FROM marked)
GROUP BY customer_id, session_no
