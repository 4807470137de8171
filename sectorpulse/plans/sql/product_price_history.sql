WITH starts AS (
    SELECT * FROM (SELECT product_id, landed_at, arg_max(price, record_id) AS price FROM price_records GROUP BY ALL)
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY landed_at)
)
SELECT product_id, (row_number() OVER in_time)::INT AS version_no, price, landed_at AS valid_from,
       lead(landed_at) OVER in_time AS valid_to
FROM starts WINDOW in_time AS (PARTITION BY product_id ORDER BY landed_at)
