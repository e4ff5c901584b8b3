WITH batches AS (
    SELECT
        row_number() OVER (ORDER BY batch_id) - 1 AS commit_no,
        batch_id,
        count(DISTINCT customer_id) AS customers,
        count(DISTINCT order_id) AS orders,
        count(DISTINCT (order_id, product_id)) FILTER (order_id IS NOT NULL AND product_id IS NOT NULL) AS order_items
    FROM batch_lines GROUP BY batch_id
)
FROM batches UNPIVOT (n_rows FOR table_name IN (customers, orders, order_items))
