WITH sent AS $sent_customers
FROM sent UNION ALL BY NAME FROM stored_customers ANTI JOIN sent USING (customer_id)
