SELECT
    msg_partition, msg_offset, item_pos,
    order_id, created_at, currency, status, channel, payment_method, total_amount,
    customer_id, full_name, email, country AS customer_country, device, segment, age,
    product_id, product_name, category, quantity, unit_price, line_total
FROM $all_lines
