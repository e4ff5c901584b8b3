WITH delivered AS (
    SELECT msg_partition, msg_offset, coalesce(octet_length(payload), 0) AS size
    FROM (SELECT DISTINCT * FROM order_messages)
    QUALIFY coalesce(
        msg_offset > max(msg_offset) FILTER (msg_time < TIMESTAMPTZ '2025-07-08 00:00:00+00')
            OVER (PARTITION BY msg_partition),
        true)
)
SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS n_messages,
    count(*) FILTER (size = 0) AS n_empty, sum(size)::BIGINT AS n_bytes
FROM delivered GROUP BY msg_partition
