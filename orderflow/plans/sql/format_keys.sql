SELECT
    order_no, customer_no,
    printf('ORD-%s-%06d', strftime(created_at AT TIME ZONE 'UTC', '%Y%m%d'), order_no) AS order_id,
    printf('C-%05d', customer_no) AS customer_id,
    'user' || customer_no || '@example.com' AS email
FROM checkouts
