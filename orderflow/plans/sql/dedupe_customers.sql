FROM $line_customers
