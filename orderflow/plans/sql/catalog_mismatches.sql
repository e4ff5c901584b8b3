WITH lines AS (SELECT *, TRY_CAST(unit_price::VARCHAR AS DECIMAL(18, 2)) AS price FROM $valued_items),
    products AS (SELECT *, TRY_CAST(unit_price::VARCHAR AS DECIMAL(18, 2)) AS price FROM product_catalog)
SELECT
    i.product_id,
    p.product_id IS NOT NULL AS in_catalog,
    count(*) AS n_lines,
    count(*) FILTER (i.product_name <> p.product_name) AS n_other_name,
    count(*) FILTER (i.category <> p.category) AS n_other_category,
    count(*) FILTER (i.price < p.price) AS n_below_list,
    count(*) FILTER (i.price > p.price) AS n_above_list,
    count(*) FILTER (amount <> i.price::DECIMAL(28, 2) * quantity) AS n_wrong_total
FROM lines i LEFT JOIN products p ON p.product_id = i.product_id
GROUP BY ALL
