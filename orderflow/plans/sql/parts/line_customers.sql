SELECT customer_id, full_name, email, country, device, segment, age
FROM $flat_lines WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY arrival DESC) = 1
