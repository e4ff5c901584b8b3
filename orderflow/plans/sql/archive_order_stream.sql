SELECT
    (msg_time AT TIME ZONE 'UTC')::DATE AS day, msg_partition, count(*) AS n_messages,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS n_bytes, count(DISTINCT payload) AS n_payloads
FROM (SELECT DISTINCT * FROM order_messages) GROUP BY ALL
