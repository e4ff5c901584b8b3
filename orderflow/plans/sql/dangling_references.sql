SELECT finding, ref_id, count(*) AS n_rows FROM (
    SELECT 'unknown_customer' AS finding, customer_id AS ref_id
    FROM stored_orders ANTI JOIN stored_customers USING (customer_id) WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'unknown_order', order_id FROM stored_order_items ANTI JOIN stored_orders USING (order_id)
    UNION ALL SELECT 'unknown_product', product_id FROM stored_order_items ANTI JOIN product_catalog USING (product_id)
    UNION ALL SELECT 'order_without_customer', order_id FROM stored_orders WHERE customer_id IS NULL
    UNION ALL SELECT 'order_without_items', order_id FROM stored_orders ANTI JOIN stored_order_items USING (order_id)
    UNION ALL
    SELECT 'customer_without_orders', customer_id FROM stored_customers ANTI JOIN stored_orders USING (customer_id)
)
GROUP BY finding, ref_id
