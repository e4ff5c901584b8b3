SELECT order_id, product_id, product_name, category, quantity, unit_price, line_total
FROM batch_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
