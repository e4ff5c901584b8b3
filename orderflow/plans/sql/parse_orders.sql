SELECT
    msg_partition, msg_offset, is_object,
    order_id, created_at, currency, status, channel, payment_method, total_amount,
    customer_id, full_name, email, country, device, segment, age,
    len(items) AS n_items
FROM $parsed
