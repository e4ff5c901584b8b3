WITH products AS (
    SELECT product_id, count(order_id) AS n_lines, coalesce(sum(amount), 0) AS total
    FROM $valued_items FULL JOIN product_catalog USING (product_id) GROUP BY ALL
), earners AS (
    SELECT product_id, sum(total) OVER (ORDER BY total DESC, product_id) AS so_far, sum(total) OVER () AS everything
    FROM products WHERE total > 0
)
SELECT product_id, n_lines, total::DOUBLE AS revenue, so_far::DOUBLE / everything AS cumulative_share,
    CASE WHEN total <= 0 THEN 'none' WHEN so_far - total < 0.80 * everything THEN 'A'
        WHEN so_far - total < 0.95 * everything THEN 'B' ELSE 'C' END AS abc_class
FROM products LEFT JOIN earners USING (product_id)
