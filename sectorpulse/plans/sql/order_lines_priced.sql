SELECT order_id, line_no, customer_id, ordered_at, product_id, product_name, volume, price, list_price,
       volume * price AS line_value
FROM lines LEFT JOIN catalog USING (product_id)
