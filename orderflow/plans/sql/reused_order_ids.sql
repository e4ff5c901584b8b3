SELECT
    order_id, count(DISTINCT customer_id) AS n_customers, count(*) AS n_messages,
    first(customer_id ORDER BY arrival) AS first_customer_id, first(total_amount ORDER BY arrival) AS first_total,
    last(customer_id ORDER BY arrival) AS last_customer_id, last(total_amount ORDER BY arrival) AS last_total
FROM $accepted GROUP BY order_id HAVING n_customers > 1
