WITH versions AS (
    SELECT batch_id, order_id, customer_id, created_at, currency, status, channel, payment_method, total_amount
    FROM $flat_lines WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, batch_id ORDER BY arrival DESC) = 1
    UNION ALL BY NAME
    FROM stored_orders
), paired AS (
    SELECT batch_id, order_id,
        struct_pack(customer_id, created_at, currency, status, channel, payment_method, total_amount) AS n,
        lag(n) OVER (PARTITION BY order_id ORDER BY batch_id NULLS FIRST) AS o
    FROM versions
)
SELECT
    batch_id, order_id,
    CASE WHEN o IS NULL THEN 'insert' ELSE 'update' END AS change_type,
    CASE WHEN o IS NOT NULL THEN concat_ws(',',
        CASE WHEN o.customer_id IS DISTINCT FROM n.customer_id THEN 'customer_id' END,
        CASE WHEN o.created_at IS DISTINCT FROM n.created_at THEN 'created_at' END,
        CASE WHEN o.currency IS DISTINCT FROM n.currency THEN 'currency' END,
        CASE WHEN o.status IS DISTINCT FROM n.status THEN 'status' END,
        CASE WHEN o.channel IS DISTINCT FROM n.channel THEN 'channel' END,
        CASE WHEN o.payment_method IS DISTINCT FROM n.payment_method THEN 'payment_method' END,
        CASE WHEN o.total_amount IS DISTINCT FROM n.total_amount THEN 'total_amount' END
    ) END AS changed_columns,
    o.status AS old_status, n.status AS new_status, o.total_amount AS old_total, n.total_amount AS new_total
FROM paired
WHERE batch_id IS NOT NULL AND changed_columns IS DISTINCT FROM ''
