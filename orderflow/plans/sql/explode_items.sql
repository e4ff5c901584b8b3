SELECT msg_partition, msg_offset, order_id, (generate_subscripts(items, 1) - 1)::INT AS item_pos, unnest(items) AS item
FROM $documents
