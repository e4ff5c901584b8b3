SELECT payment_method, count(*) AS n_orders FROM stored_orders GROUP BY payment_method
