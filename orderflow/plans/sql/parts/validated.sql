-- Each distinct message with what becomes of it.
SELECT *, CASE
    WHEN NOT is_object THEN 'malformed_json'
    WHEN coalesce(len(items), 0) = 0 THEN 'no_items'
    WHEN order_id IS NULL OR customer_id IS NULL
        OR list_count([json_extract_string(item, '$.product_id') FOR item IN items]) < len(items) THEN 'null_key'
    ELSE 'kept'
END AS outcome
FROM $parsed
