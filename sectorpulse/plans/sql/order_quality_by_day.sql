WITH by_lines AS (
    SELECT order_id, bool_or(product_id IS NULL OR volume IS NULL OR price IS NULL) AS gaps,
           bool_or(product_id NOT IN (SELECT product_id FROM catalog) AND product_id IS NOT NULL) AS unlisted,
           bool_or(volume NOT BETWEEN 0 AND 100) AS bad_volume, sum(volume * price) AS value
    FROM lines GROUP BY order_id
),
verdicts AS (
    SELECT enqueued_at::DATE AS arrival_date,
           customer_id IS NULL OR ordered_at IS NULL OR isfinite(amount) IS NOT TRUE OR order_lines IS NULL
               OR gaps IS TRUE AS incomplete,
           customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_master) AS stranger,
           unlisted IS TRUE AS unknown_product,
           (len(order_lines) NOT BETWEEN 1 AND 100 OR bad_volume) IS TRUE AS out_of_bounds,
           NOT incomplete AND abs(amount - coalesce(value, 0)) > 0.005 AS wrong_amount
    FROM orders LEFT JOIN by_lines USING (order_id)
)
SELECT arrival_date, count(*) AS order_count, count(*) FILTER (incomplete) AS incomplete_count,
       count(*) FILTER (stranger) AS unknown_customer_count, count(*) FILTER (unknown_product) AS unknown_product_count,
       count(*) FILTER (out_of_bounds) AS out_of_bounds_count, count(*) FILTER (wrong_amount) AS wrong_amount_count,
       count(*) FILTER (NOT (incomplete OR stranger OR unknown_product OR out_of_bounds OR wrong_amount)) AS clean_count
FROM verdicts GROUP BY 1
