WITH lists AS (
    SELECT customer_id, industries
    FROM (SELECT customer_id, specialized_industries AS industries FROM customer_master
          UNION ALL BY NAME FROM cleansed_raw)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC NULLS LAST, record_id DESC) = 1
),
members AS (
    SELECT DISTINCT * FROM (SELECT customer_id, unnest(industries) AS industry FROM lists) WHERE industry <> ''
),
figures AS (
    SELECT industry, count(*) FILTER (NOT recent) AS baseline_orders, count(*) FILTER (recent) AS recent_orders,
           avg(amount) FILTER (NOT recent) AS past_30_days_avg_price,
           avg(amount) FILTER (recent) AS last_24_hours_avg_price,
           last_24_hours_avg_price / nullif(past_30_days_avg_price, 0) - 1 AS change_in_24_hours
    FROM measurable JOIN members USING (customer_id) JOIN periods USING (order_id) GROUP BY industry
)
SELECT *, CASE WHEN change_in_24_hours IS NOT NULL THEN
    row_number() OVER (ORDER BY round(abs(change_in_24_hours), 10) DESC NULLS LAST, industry)::INT END AS rank_no
FROM figures
