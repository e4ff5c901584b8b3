WITH sent AS $sent_orders
FROM sent UNION ALL BY NAME FROM stored_orders ANTI JOIN sent USING (order_id)
