WITH lines AS $priced_lines, stored_lines AS (
    FROM lines WHERE order_no NOT IN (SELECT order_no FROM lines WHERE product_id IS NULL)
    QUALIFY row_number() OVER (PARTITION BY order_no, product_id ORDER BY line_no DESC) = 1
)
SELECT country, category, count(DISTINCT order_no) AS n_orders, count(*) AS n_items,
    sum(TRY_CAST(amount AS DECIMAL(18, 2)))::DOUBLE AS revenue
FROM stored_lines JOIN checkouts USING (order_no) LEFT JOIN shoppers USING (customer_no)
WHERE customer_no IS NOT NULL
GROUP BY country, category
