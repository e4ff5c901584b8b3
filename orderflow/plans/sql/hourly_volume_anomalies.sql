WITH placed AS (SELECT order_id, date_trunc('hour', created_at AT TIME ZONE 'UTC') AS start FROM stored_orders),
hours AS (
    SELECT start, count(order_id) AS n_orders
    FROM (SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 HOUR)) AS start FROM placed)
    LEFT JOIN placed USING (start) GROUP BY start
), compared AS (
    SELECT *, (lag(n_orders, 168) OVER w + lag(n_orders, 336) OVER w
        + lag(n_orders, 504) OVER w + lag(n_orders, 672) OVER w) / 4 AS expected
    FROM hours WINDOW w AS (ORDER BY start)
)
SELECT start AT TIME ZONE 'UTC' AS hour, n_orders, expected, (n_orders - expected) / sqrt(expected + 1) AS score,
    CASE WHEN score > 0 THEN 'peak' ELSE 'drop' END AS direction
FROM compared WHERE abs(score) >= 3
