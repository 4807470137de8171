SELECT DISTINCT order_id, customer_id FROM lines WHERE product_id IS NOT NULL
