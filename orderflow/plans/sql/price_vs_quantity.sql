SELECT unit_price, quantity, count(*) AS n_lines FROM stored_order_items GROUP BY unit_price, quantity
