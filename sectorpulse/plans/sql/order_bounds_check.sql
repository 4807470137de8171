SELECT order_id, 'no_lines' AS rule_name, 0 AS observed, NULL::INT AS first_line_no
FROM orders WHERE coalesce(len(order_lines), 0) = 0
UNION ALL
SELECT order_id, 'too_many_lines', len(order_lines)::INT, NULL FROM orders WHERE len(order_lines) > 100
UNION ALL
SELECT order_id, 'volume_out_of_range', count(*)::INT, min(line_no)
FROM lines WHERE volume NOT BETWEEN 0 AND 100 GROUP BY ALL
UNION ALL
SELECT order_id, 'volume_missing', count(*)::INT, min(line_no) FROM lines WHERE volume IS NULL GROUP BY ALL
