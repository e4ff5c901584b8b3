WITH lines AS $accepted_lines, listed AS (
    SELECT order_id, product_id FROM lines QUALIFY arrival = max(arrival) OVER (PARTITION BY order_id)
), pairs AS (
    SELECT order_id, product_id, 'message' AS origin, quantity, line_total, arrival, item_pos FROM lines
    UNION ALL
    SELECT order_id, product_id, 'stored', quantity, line_total, 0, 0 FROM stored_order_items
)
SELECT order_id, product_id, origin, quantity, line_total
FROM pairs ANTI JOIN listed USING (order_id, product_id)
WHERE order_id IN (SELECT order_id FROM listed)
QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY arrival DESC, item_pos DESC) = 1
