SELECT i.*, o.* EXCLUDE (order_id, customer_id), c.*
FROM $sent_items i
JOIN $sent_orders o ON o.order_id = i.order_id
JOIN $sent_customers c ON c.customer_id = o.customer_id
