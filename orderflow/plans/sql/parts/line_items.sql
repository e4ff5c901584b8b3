SELECT order_id, product_id, product_name, category, quantity, unit_price, line_total
FROM $flat_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY arrival DESC) = 1
