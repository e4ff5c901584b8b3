-- One row per item of each distinct message, usable or not.
SELECT
    * EXCLUDE (item),
    item ->> '$.product_id' AS product_id,
    item ->> '$.product_name' AS product_name,
    item ->> '$.category' AS category,
    CASE WHEN json_type(item, '$.quantity') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(item ->> '$.quantity' AS INT) END AS quantity,
    CASE WHEN json_type(item, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(item ->> '$.unit_price' AS DOUBLE) END AS unit_price,
    CASE WHEN json_type(item, '$.line_total') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(item ->> '$.line_total' AS DOUBLE) END AS line_total
FROM (
    SELECT * EXCLUDE (doc, items), unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS item_pos
    FROM $validated
)
