WITH placed AS $valued_orders, days AS (
    SELECT day, count(order_id) AS n_orders, coalesce(sum(amount), 0) AS total, avg(amount) AS aov
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM placed)
    LEFT JOIN placed USING (day) GROUP BY day
)
SELECT
    day, n_orders, total::DOUBLE AS revenue, aov,
    (sum(total) OVER (ORDER BY day ROWS 6 PRECEDING))::DOUBLE AS revenue_7d,
    (sum(total) OVER (PARTITION BY date_trunc('month', day) ORDER BY day))::DOUBLE AS revenue_mtd,
    total::DOUBLE / nullif(lag(total, 7) OVER (ORDER BY day), 0) AS week_ratio
FROM days
