WITH totals AS (
    SELECT country, product_id, coalesce(sum(amount), 0) AS total, coalesce(sum(quantity), 0)::BIGINT AS units,
        count(DISTINCT order_id) AS n_orders
    FROM $valued_items JOIN stored_orders USING (order_id) LEFT JOIN stored_customers USING (customer_id)
    WHERE status IS DISTINCT FROM 'cancelled' GROUP BY ALL
)
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY total DESC, product_id))::INT AS place,
    product_id, product_name, total::DOUBLE AS revenue, units, n_orders
FROM totals LEFT JOIN product_catalog USING (product_id)
QUALIFY place <= 10
