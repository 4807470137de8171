SELECT order_id, customer_id, amount, len(order_lines)::INT AS line_count,
       replace(strftime(ordered_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS timestamp_text
FROM measurable
WHERE order_id <> '' AND customer_id <> '' AND order_lines IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM lines WHERE product_id IS NULL OR volume IS NULL OR price IS NULL)
