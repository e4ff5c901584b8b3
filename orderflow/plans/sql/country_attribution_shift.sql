WITH last_lines AS (
    SELECT
        total_amount,
        first_value(country) OVER (PARTITION BY order_id, customer_id ORDER BY arrival) AS country_then,
        first_value(country) OVER (PARTITION BY customer_id ORDER BY arrival DESC) AS country_now
    FROM $flat_lines WHERE customer_id IS NOT NULL
    QUALIFY order_id IS NOT NULL AND row_number() OVER (PARTITION BY order_id ORDER BY arrival DESC) = 1
)
SELECT country_then, country_now, count(*) AS n_orders,
    sum(TRY_CAST(total_amount::VARCHAR AS DECIMAL(18, 2)))::DOUBLE AS revenue
FROM last_lines GROUP BY ALL
