SELECT order_id, customer_id, created_at, currency, status, channel, payment_method, total_amount
FROM $flat_lines WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrival DESC) = 1
