WITH baskets AS (
    SELECT order_id, list((product_id, quantity) ORDER BY product_id) AS basket
    FROM stored_order_items GROUP BY order_id
)
SELECT
    order_id, customer_id,
    lag(order_id) OVER alike AS previous_order_id,
    (epoch_us(created_at) - epoch_us(lag(created_at) OVER alike)) / 1e6 AS gap_seconds
FROM stored_orders JOIN baskets USING (order_id)
WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
WINDOW alike AS (PARTITION BY customer_id, basket ORDER BY created_at, order_id)
QUALIFY gap_seconds <= 300
