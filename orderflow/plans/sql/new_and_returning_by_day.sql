WITH placed AS (
    SELECT customer_id, day, min(day) OVER (PARTITION BY customer_id) AS first_day
    FROM $valued_orders WHERE customer_id IS NOT NULL AND day IS NOT NULL
), days AS (
    SELECT day, count(DISTINCT customer_id) FILTER (day = first_day) AS n_new,
        count(DISTINCT customer_id) FILTER (day > first_day) AS n_returning
    FROM placed GROUP BY day
)
SELECT *, n_returning / (n_new + n_returning) AS returning_rate,
    (sum(n_new) OVER (ORDER BY day))::BIGINT AS n_customers_to_date
FROM days
