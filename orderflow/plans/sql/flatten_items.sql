SELECT msg_partition, msg_offset, order_id, item_pos,
    product_id, product_name, category, quantity, unit_price, line_total
FROM $all_lines
