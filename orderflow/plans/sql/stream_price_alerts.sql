WITH lines AS (
    SELECT
        msg_partition, msg_offset, item_pos, order_id, product_id, quantity, p.product_id IS NULL AS is_unknown,
        TRY_CAST(l.unit_price::VARCHAR AS DECIMAL(18, 2)) AS paid,
        TRY_CAST(p.unit_price::VARCHAR AS DECIMAL(18, 2)) AS listed,
        TRY_CAST(line_total::VARCHAR AS DECIMAL(18, 2)) AS total
    FROM $accepted_lines l LEFT JOIN product_catalog p USING (product_id)
)
SELECT
    msg_partition, msg_offset, item_pos, order_id, product_id,
    CASE
        WHEN is_unknown THEN 'unknown_product'
        WHEN quantity IS NULL OR paid IS NULL OR total IS NULL THEN 'missing_value'
        WHEN paid > listed THEN 'above_list'
        WHEN paid::DECIMAL(28, 2) * 2 < listed THEN 'below_half'
        WHEN total <> paid::DECIMAL(28, 2) * quantity THEN 'wrong_total'
    END AS alert,
    paid::DOUBLE AS unit_price, listed::DOUBLE AS list_price
FROM lines WHERE alert IS NOT NULL
