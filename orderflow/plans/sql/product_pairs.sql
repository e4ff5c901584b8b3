WITH members AS (SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS n FROM stored_order_items)
SELECT
    a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    n_both / n_a AS confidence_a_to_b, n_both / n_b AS confidence_b_to_a,
    n_both * (SELECT count(DISTINCT order_id) FROM members) / (n_a * n_b) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, n_a, n_b HAVING n_both >= 5
