WITH buyers AS (
    SELECT customer_id, (DATE '2025-07-01' - max(day))::INT AS recency_days, count(*) AS n_orders,
        coalesce(sum(amount), 0) AS amount
    FROM $valued_orders
    WHERE customer_id IS NOT NULL AND day < DATE '2025-07-01' AND status IS DISTINCT FROM 'cancelled'
    GROUP BY customer_id
)
SELECT
    customer_id, recency_days, n_orders, amount::DOUBLE AS spend,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
