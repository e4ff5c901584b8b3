WITH statuses AS (
    SELECT order_id, status, arrival FROM $flat_lines WHERE order_id IS NOT NULL
    UNION ALL
    SELECT order_id, status, 0 FROM stored_orders
), moves AS (
    SELECT order_id, lag(status) OVER history AS from_status, status AS to_status
    FROM statuses
    WINDOW history AS (PARTITION BY order_id ORDER BY arrival)
    QUALIFY row_number() OVER history > 1 AND from_status IS DISTINCT FROM to_status
)
SELECT from_status, to_status, count(*) AS n_transitions, count(DISTINCT order_id) AS n_orders,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM moves GROUP BY from_status, to_status
