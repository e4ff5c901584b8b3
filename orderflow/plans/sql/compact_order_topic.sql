WITH marked AS (
    SELECT
        msg_partition, msg_offset, order_id, product_id,
        arrival = max(arrival) OVER (PARTITION BY customer_id) AS holds_customer,
        arrival = max(arrival) OVER (PARTITION BY order_id) AS holds_order,
        arrival = max(arrival) OVER (PARTITION BY order_id, product_id) AS holds_item
    FROM $accepted_lines
)
SELECT msg_partition, msg_offset, order_id, holds_customer, holds_order,
    count(DISTINCT product_id) FILTER (holds_item) AS n_items_held
FROM marked
GROUP BY ALL
HAVING holds_customer OR holds_order OR n_items_held > 0
