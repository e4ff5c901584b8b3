SELECT order_no, line_no, product_id, product_name, category, quantity,
    price::DOUBLE AS unit_price, amount::DOUBLE AS line_total, in_catalog
FROM $priced_lines
