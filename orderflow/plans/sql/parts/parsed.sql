-- Each distinct message with its typed fields, its items as JSON, and its place in the order of arrival.
WITH decoded AS (
    SELECT msg_partition, msg_offset, msg_time, TRY(decode(payload)) AS text, count(*) AS n_deliveries
    FROM order_messages
    GROUP BY msg_partition, msg_offset, msg_time, payload
), checked AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(text AS JSON)) = 'OBJECT' THEN TRY_CAST(text AS JSON) END AS doc
    FROM decoded
)
SELECT
    msg_partition, msg_offset, msg_time, n_deliveries, doc,
    row_number() OVER (ORDER BY msg_time, msg_partition, msg_offset) AS arrival,
    doc IS NOT NULL AS is_object,
    doc ->> '$.order_id' AS order_id,
    doc ->> '$.created_at' AS sent_as,
    CASE
        WHEN regexp_full_match(sent_as, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN TRY_CAST(sent_as AS TIMESTAMPTZ)
        WHEN regexp_full_match(sent_as, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?')
            THEN TRY_CAST(sent_as AS TIMESTAMP) AT TIME ZONE 'UTC'
    END AS created_at,
    doc ->> '$.currency' AS currency,
    doc ->> '$.status' AS status,
    doc ->> '$.channel' AS channel,
    doc ->> '$.payment_method' AS payment_method,
    CASE WHEN json_type(doc, '$.total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(doc ->> '$.total_amount' AS DOUBLE) END AS total_amount,
    doc ->> '$.customer.customer_id' AS customer_id,
    doc ->> '$.customer.full_name' AS full_name,
    doc ->> '$.customer.email' AS email,
    doc ->> '$.customer.country' AS country,
    doc ->> '$.customer.device' AS device,
    doc ->> '$.customer.segment' AS segment,
    CASE WHEN json_type(doc, '$.customer.age') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(doc ->> '$.customer.age' AS INT) END AS age,
    CASE WHEN json_type(doc, '$.items') = 'ARRAY' THEN json_extract(doc, '$.items[*]') END AS items
FROM checked
