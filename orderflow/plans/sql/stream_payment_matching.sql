WITH messages AS $accepted, placements AS (
    SELECT order_id, min(msg_time) AS placed_at, placed_at + INTERVAL 24 HOURS AS due_at
    FROM messages WHERE status = 'placed' GROUP BY order_id
)
SELECT
    p.order_id, placed_at,
    coalesce(m.status, if((SELECT max(msg_time) FROM messages) > due_at, 'overdue', 'open')) AS outcome,
    m.msg_time AS settled_at
FROM placements p LEFT JOIN messages m
    ON m.order_id = p.order_id AND m.status IN ('paid', 'cancelled') AND m.msg_time BETWEEN placed_at AND due_at
QUALIFY row_number() OVER (PARTITION BY p.order_id ORDER BY m.arrival) = 1
