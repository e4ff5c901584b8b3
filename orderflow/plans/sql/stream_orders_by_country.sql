SELECT country, count(*) AS n_orders, count(DISTINCT customer_id) AS n_customers
FROM $sent_orders JOIN $sent_customers USING (customer_id) GROUP BY country
