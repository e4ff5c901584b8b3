SELECT
    msg_partition,
    lag(msg_offset) OVER offsets + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER offsets - 1 AS n_missing,
    lag(msg_time) OVER offsets AS time_before,
    msg_time AS time_after
FROM (SELECT DISTINCT msg_partition, msg_offset, msg_time FROM order_messages)
WINDOW offsets AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY n_missing > 0
