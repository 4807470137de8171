WITH calendar AS (
    SELECT unnest(generate_series(min(enqueued_at)::DATE, max(enqueued_at)::DATE, INTERVAL 1 DAY))::DATE AS order_date
    FROM live_orders
)
SELECT order_date, count(order_id) AS order_count,
       CASE WHEN order_count < 100 THEN 'low' WHEN order_count > 200 THEN 'high' ELSE 'ok' END AS volume_status,
       order_count < max(order_count) OVER () // 2 AS below_half_peak
FROM calendar LEFT JOIN orders ON ordered_at::DATE = order_date GROUP BY 1
