SELECT customer_id, full_name, email, customer_country AS country, device, segment, age
FROM batch_lines WHERE customer_id IS NOT NULL
