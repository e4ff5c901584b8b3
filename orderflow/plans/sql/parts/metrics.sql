-- The eight dashboard metrics over shop_customers, shop_orders, shop_items and report_day.
SELECT metric, label, order_hour, unit_price, quantity, metric_value::DOUBLE AS metric_value FROM (
    SELECT 'orders_per_hour' AS metric,
        date_trunc('hour', created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS order_hour,
        count(*)::DOUBLE AS metric_value
    FROM shop_orders WHERE created_at IS NOT NULL GROUP BY order_hour
    UNION ALL BY NAME
    SELECT 'revenue_by_category' AS metric, category AS label,
        sum(TRY_CAST(line_total::VARCHAR AS DECIMAL(18, 2))) AS metric_value
    FROM shop_items GROUP BY category
    UNION ALL BY NAME
    SELECT 'average_order_value' AS metric, avg(TRY_CAST(total_amount::VARCHAR AS DECIMAL(18, 2))) AS metric_value
    FROM shop_orders WHERE (created_at AT TIME ZONE 'UTC')::DATE = (FROM report_day)
    UNION ALL BY NAME
    SELECT 'returning_customer_rate' AS metric, avg((n > 1)::INT) AS metric_value
    FROM (SELECT count(*) AS n FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
    UNION ALL BY NAME
    SELECT 'orders_by_payment_method' AS metric, payment_method AS label, count(*) AS metric_value
    FROM shop_orders GROUP BY payment_method
    UNION ALL BY NAME
    SELECT 'orders_by_channel' AS metric, channel AS label, count(*) AS metric_value
    FROM shop_orders GROUP BY channel
    UNION ALL BY NAME
    SELECT 'orders_by_country' AS metric, country AS label, count(*) AS metric_value
    FROM shop_orders LEFT JOIN shop_customers USING (customer_id) GROUP BY country
    UNION ALL BY NAME
    SELECT 'price_vs_quantity' AS metric, unit_price, quantity, count(*) AS metric_value
    FROM shop_items GROUP BY unit_price, quantity
)
