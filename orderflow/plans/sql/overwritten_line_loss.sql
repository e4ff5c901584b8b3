WITH lines AS (
    SELECT category, coalesce(TRY_CAST(line_total::VARCHAR AS DECIMAL(18, 2)), 0) AS amount,
        item_pos < max(item_pos) OVER (PARTITION BY arrival, product_id) AS is_lost
    FROM $accepted_lines
    QUALIFY arrival = max(arrival) OVER (PARTITION BY order_id)
)
SELECT
    category, count(*) AS n_lines, count(*) FILTER (is_lost) AS n_overwritten,
    sum(amount)::DOUBLE AS sent_revenue,
    coalesce(sum(amount) FILTER (is_lost), 0)::DOUBLE AS lost_revenue,
    lost_revenue / nullif(sent_revenue, 0) AS lost_share
FROM lines GROUP BY category
