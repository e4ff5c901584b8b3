SELECT
    grouping(country, channel, payment_method)::INT AS rolled_up, country, channel, payment_method,
    count(*) AS n_orders, count(DISTINCT customer_id) AS n_customers,
    count(*) FILTER (status = 'cancelled') AS n_cancelled, sum(amount)::DOUBLE AS revenue
FROM $valued_orders LEFT JOIN stored_customers USING (customer_id)
GROUP BY CUBE (country, channel, payment_method) HAVING n_orders > 0
