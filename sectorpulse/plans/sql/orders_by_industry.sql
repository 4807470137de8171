SELECT industry, order_id, amount FROM industry_orders
