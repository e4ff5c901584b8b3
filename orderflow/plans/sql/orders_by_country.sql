SELECT country, count(*) AS n_orders
FROM stored_orders LEFT JOIN stored_customers USING (customer_id) GROUP BY country
