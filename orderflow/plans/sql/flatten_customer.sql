SELECT * RENAME (country AS customer_country) FROM (SELECT * EXCLUDE (customer), customer.* FROM $documents)
