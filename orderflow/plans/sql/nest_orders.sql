WITH baskets AS (
    SELECT order_id,
        list(struct_pack(product_id, product_name, category, quantity, unit_price, line_total)
            ORDER BY product_id) AS lines
    FROM stored_order_items GROUP BY order_id
)
SELECT
    order_id, created_at, currency, status, channel, payment_method, total_amount,
    CASE WHEN customer_id IS NOT NULL
        THEN struct_pack(customer_id, full_name, email, country, device, segment, age) END AS customer,
    coalesce(lines, []) AS items
FROM stored_orders LEFT JOIN stored_customers USING (customer_id) LEFT JOIN baskets USING (order_id)
