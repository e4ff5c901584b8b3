SELECT
    order_no, line_no, product_id, product_name, category, quantity,
    TRY_CAST(unit_price::VARCHAR AS DECIMAL(18, 2)) AS price,
    price::DECIMAL(28, 2) * quantity AS amount,
    p.product_id IS NOT NULL AS in_catalog
FROM (SELECT DISTINCT * FROM checkout_lines) LEFT JOIN product_catalog p USING (product_id)
