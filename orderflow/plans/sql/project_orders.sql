SELECT order_id, customer_id, created_at, currency, status, channel, payment_method, total_amount
FROM batch_lines WHERE order_id IS NOT NULL
