SELECT
    date_trunc('hour', created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, count(*) AS n_orders,
    count(*) FILTER (status = 'cancelled') AS n_cancelled,
    sum(TRY_CAST(total_amount::VARCHAR AS DECIMAL(18, 2)))::DOUBLE AS revenue
FROM $sent_orders WHERE created_at IS NOT NULL GROUP BY ALL
