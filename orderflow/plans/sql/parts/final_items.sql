WITH sent AS $sent_items
FROM sent UNION ALL BY NAME FROM stored_order_items ANTI JOIN sent USING (order_id, product_id)
