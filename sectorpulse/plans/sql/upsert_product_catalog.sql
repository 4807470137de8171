WITH latest AS (
    SELECT product_id, product_name, price FROM price_records
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY landed_at DESC, record_id DESC) = 1
)
SELECT latest.*, old.price AS old_price,
       CASE WHEN old.product_id IS NULL THEN 'inserted'
            WHEN old.product_name IS NOT DISTINCT FROM latest.product_name AND old.price = latest.price THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM latest LEFT JOIN product_catalog AS old USING (product_id)
UNION ALL
SELECT *, price, 'unchanged' FROM product_catalog ANTI JOIN latest USING (product_id)
