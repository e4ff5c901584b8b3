SELECT customer_id, full_name, email, country, device, segment, age
FROM $accepted
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY arrival DESC) = 1
