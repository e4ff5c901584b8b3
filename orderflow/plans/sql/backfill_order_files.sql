WITH compared AS (
    SELECT 'customers' AS table_name, o.customer_id IS NOT NULL AS was_stored, n.customer_id IS NOT NULL AS was_sent,
        o IS NOT DISTINCT FROM n AS is_same
    FROM stored_customers o FULL JOIN $sent_customers n ON n.customer_id = o.customer_id
    UNION ALL
    SELECT 'orders', o.order_id IS NOT NULL, n.order_id IS NOT NULL, o IS NOT DISTINCT FROM n
    FROM stored_orders o FULL JOIN $sent_orders n ON n.order_id = o.order_id
    UNION ALL
    SELECT 'order_items', o.order_id IS NOT NULL, n.order_id IS NOT NULL, o IS NOT DISTINCT FROM n
    FROM stored_order_items o FULL JOIN $sent_items n ON n.order_id = o.order_id AND n.product_id = o.product_id
)
SELECT
    table_name,
    count(*) FILTER (NOT was_stored) AS n_inserted,
    count(*) FILTER (was_stored AND was_sent AND NOT is_same) AS n_changed,
    count(*) FILTER (was_stored AND was_sent AND is_same) AS n_confirmed,
    count(*) FILTER (NOT was_sent) AS n_untouched,
    count(was_sent) AS n_rows
FROM (VALUES ('customers'), ('orders'), ('order_items')) names(table_name) LEFT JOIN compared USING (table_name)
GROUP BY table_name
