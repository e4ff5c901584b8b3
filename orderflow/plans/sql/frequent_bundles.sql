WITH RECURSIVE baskets AS (
    SELECT count(DISTINCT order_id) AS n, greatest(5, ceil(n / 2000)) AS needed FROM stored_order_items
), occurrences AS (
    SELECT order_id, [product_id] AS products FROM stored_order_items
    UNION ALL
    SELECT order_id, list_append(products, product_id)
    FROM occurrences JOIN stored_order_items USING (order_id) WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= (SELECT needed FROM baskets)
)
SELECT products, len(products)::INT AS n_products, count(*) AS n_orders, count(*) / (SELECT n FROM baskets) AS support
FROM occurrences WHERE len(products) > 1 GROUP BY products
