FROM $line_orders
