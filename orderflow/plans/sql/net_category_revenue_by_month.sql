WITH totals AS (
    SELECT date_trunc('month', day)::DATE AS month, category, count(DISTINCT order_id) AS n_orders,
        coalesce(sum(i.amount), 0) AS gross, coalesce(sum(i.amount) FILTER (status = 'cancelled'), 0) AS cancelled
    FROM $valued_items i JOIN $valued_orders USING (order_id)
    WHERE day IS NOT NULL GROUP BY ALL
)
SELECT
    month, category, n_orders, gross::DOUBLE AS gross_revenue, cancelled::DOUBLE AS cancelled_revenue,
    (gross - cancelled)::DOUBLE AS net_revenue,
    net_revenue / nullif(sum(gross - cancelled) OVER (PARTITION BY month), 0) AS net_share
FROM totals
