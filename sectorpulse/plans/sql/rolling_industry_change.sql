WITH days AS (
    SELECT industry, ordered_at::DATE AS order_date, count(*) AS day_orders, avg(amount) AS day_avg_price,
           sum(sum(amount)) OVER past / sum(count(*)) OVER past AS past_30_days_avg_price,
           day_avg_price / nullif(past_30_days_avg_price, 0) - 1 AS change_in_24_hours
    FROM industry_orders GROUP BY 1, 2
    WINDOW past AS (
        PARTITION BY industry ORDER BY order_date RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT *, CASE WHEN change_in_24_hours IS NOT NULL THEN row_number() OVER by_change END::INT AS rank_no
FROM days
WINDOW by_change AS (PARTITION BY order_date ORDER BY round(abs(change_in_24_hours), 10) DESC NULLS LAST, industry)
