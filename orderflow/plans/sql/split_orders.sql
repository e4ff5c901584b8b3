SELECT msg_partition, msg_offset, outcome, order_id, n_deliveries FROM $validated
