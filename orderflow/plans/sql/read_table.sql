FROM $upserted_orders
