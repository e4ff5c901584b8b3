SELECT
    order_id,
    CASE
        WHEN count(product_id) = 0 THEN 'no_items'
        WHEN o.amount IS NULL OR count(i.amount) < count(product_id) THEN 'missing_amount'
        WHEN o.amount - sum(i.amount) >= 0.01 THEN 'items_short'
        WHEN o.amount - sum(i.amount) <= -0.01 THEN 'items_over'
    END AS finding,
    count(product_id) AS n_items,
    o.amount::DOUBLE AS total_amount,
    sum(i.amount)::DOUBLE AS items_total,
    (o.amount - sum(i.amount))::DOUBLE AS difference
FROM $valued_orders o LEFT JOIN $valued_items i USING (order_id)
GROUP BY order_id, o.amount
HAVING finding IS NOT NULL
