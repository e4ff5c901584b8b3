WITH shop_customers AS (FROM stored_customers),
    shop_orders AS (FROM stored_orders),
    shop_items AS (FROM stored_order_items),
    report_day AS (SELECT DATE '2025-06-30')
FROM $metrics
