WITH lists AS (SELECT product_id, landed_at, arg_max(price, record_id) AS in_force FROM price_records GROUP BY ALL),
charged AS (SELECT * FROM lines WHERE product_id IS NOT NULL AND price IS NOT NULL AND ordered_at IS NOT NULL)
SELECT charged.product_id, count(*) - count(in_force) AS no_price_lines,
       count(*) FILTER (price - in_force < -0.005) AS below_lines,
       count(*) FILTER (price - in_force > 0.005) AS above_lines,
       count(*) FILTER (abs(price - in_force) <= 0.005) AS matching_lines
FROM charged ASOF LEFT JOIN lists ON charged.product_id = lists.product_id AND ordered_at >= landed_at GROUP BY 1
