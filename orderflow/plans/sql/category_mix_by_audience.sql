WITH totals AS (
    SELECT
        segment, device,
        CASE WHEN age BETWEEN 18 AND 29 THEN '18-29' WHEN age BETWEEN 30 AND 44 THEN '30-44'
            WHEN age BETWEEN 45 AND 59 THEN '45-59' WHEN age BETWEEN 60 AND 75 THEN '60-75'
            ELSE 'unknown' END AS age_band,
        category, count(DISTINCT customer_id) AS n_customers, coalesce(sum(amount), 0) AS total
    FROM $valued_items JOIN stored_orders USING (order_id) JOIN stored_customers USING (customer_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (total), total::DOUBLE AS revenue,
    revenue / nullif(sum(total) OVER (PARTITION BY segment, device, age_band), 0) AS share
FROM totals
