WITH contributions AS (
    SELECT industry, customer_id, coalesce(sum(amount) FILTER (recent), 0) AS recent_amount,
           coalesce(sum(amount) FILTER (NOT recent), 0) AS baseline_amount,
           recent_amount / recent_orders - baseline_amount / baseline_orders AS contribution
    FROM period_orders JOIN changes USING (industry) WHERE recent_orders > 0 AND baseline_orders > 0
    GROUP BY industry, customer_id, recent_orders, baseline_orders
)
SELECT industry,
       row_number() OVER (PARTITION BY industry ORDER BY round(abs(contribution), 8) DESC, customer_id)::INT AS rank_no,
       * EXCLUDE (industry)
FROM contributions QUALIFY rank_no <= 5
