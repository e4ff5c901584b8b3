-- Each distinct JSON object as a typed, nested document.
WITH baskets AS (
    SELECT msg_partition, msg_offset,
        list(struct_pack(product_id, product_name, category, quantity, unit_price, line_total)
            ORDER BY item_pos) AS typed
    FROM $all_lines GROUP BY ALL
)
SELECT
    msg_partition, msg_offset,
    order_id, created_at, currency, status, channel, payment_method, total_amount,
    CASE WHEN json_type(doc, '$.customer') = 'OBJECT'
        THEN struct_pack(customer_id, full_name, email, country, device, segment, age) END AS customer,
    list_transform(items, lambda item, place: CASE WHEN json_type(item) = 'OBJECT' THEN typed[place] END) AS items
FROM $parsed LEFT JOIN baskets USING (msg_partition, msg_offset)
WHERE is_object
