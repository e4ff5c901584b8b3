WITH lines AS $flat_lines, keyed AS (
    SELECT batch_id, 'customers' AS table_name, [customer_id] AS id FROM lines
    UNION ALL SELECT batch_id, 'orders', [order_id] FROM lines
    UNION ALL SELECT batch_id, 'order_items', [order_id, product_id] FROM lines
), known AS (
    SELECT 'customers' AS table_name, [customer_id] AS id FROM stored_customers
    UNION ALL SELECT 'orders', [order_id] FROM stored_orders
    UNION ALL SELECT 'order_items', [order_id, product_id] FROM stored_order_items
), marked AS (
    SELECT keyed.*, list_count(id) = len(id) AS is_whole,
        known.id IS NULL AND batch_id = min(batch_id) OVER (PARTITION BY table_name, id) AS is_new
    FROM keyed LEFT JOIN known USING (table_name, id)
)
SELECT
    batch_id, table_name,
    count(DISTINCT id) FILTER (is_whole) AS n_rows,
    count(DISTINCT id) FILTER (is_whole AND is_new) AS n_inserted,
    count(DISTINCT id) FILTER (is_whole AND NOT is_new) AS n_updated,
    count(*) FILTER (NOT is_whole) AS n_null_key
FROM marked GROUP BY batch_id, table_name
