SELECT order_id, customer_id, created_at, currency, status, channel, payment_method, total_amount
FROM $accepted
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrival DESC) = 1
