SELECT product_id, order_no, line_no, quantity, product_name, category, unit_price,
    p.product_id IS NOT NULL AS in_catalog
FROM (SELECT DISTINCT * FROM checkout_lines) LEFT JOIN product_catalog p USING (product_id)
