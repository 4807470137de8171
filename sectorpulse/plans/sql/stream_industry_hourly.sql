WITH timed AS (
    SELECT *, date_trunc('hour', ordered_at) AS hour_start, hour_start + INTERVAL 25 HOUR AS deadline,
           enqueued_at > deadline AS late
    FROM industry_orders
)
SELECT industry, hour_start, count(*) FILTER (NOT late) AS order_count,
       coalesce(sum(amount) FILTER (NOT late), 0) AS total_amount,
       count(*) FILTER (late) AS late_count, coalesce(sum(amount) FILTER (late), 0) AS late_amount
FROM timed, clock WHERE now > deadline GROUP BY ALL
