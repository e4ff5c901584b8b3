SELECT order_id, product_id, product_name, category, quantity, unit_price, line_total
FROM $accepted_lines
QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY arrival DESC, item_pos DESC) = 1
