WITH records AS (
    SELECT file_path, landed_at, fields[list_position(header, 'product_id')] AS product_id,
           fields[list_position(header, 'product_name')] AS product_name,
           fields[list_position(header, 'price')] AS price_text, try_cast(price_text AS DOUBLE) AS price
    FROM csv_records WHERE dataset = 'products' AND record_no > 0
),
known (product_id, product_name, price_text) AS (
    SELECT coalesce(product_id, ''), coalesce(product_name, ''), coalesce(price, '') FROM raw_products
)
SELECT product_id, product_name, price_text, price, first(file_path ORDER BY landed_at, file_path) AS source_file
FROM records ANTI JOIN known USING (product_id, product_name, price_text)
WHERE product_id || product_name IS NOT NULL AND isfinite(price)
  AND regexp_full_match(price_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
GROUP BY ALL
