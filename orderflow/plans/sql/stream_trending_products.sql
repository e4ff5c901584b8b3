WITH listings AS (
    SELECT order_id, product_id,
        time_bucket(INTERVAL 6 HOURS, created_at AT TIME ZONE 'UTC') - to_hours(unnest([0, 6, 12, 18])) AS start
    FROM $accepted_lines WHERE created_at IS NOT NULL
), counts AS (SELECT start, product_id, count(DISTINCT order_id) AS n_orders FROM listings GROUP BY ALL)
SELECT start AT TIME ZONE 'UTC' AS window_start,
    (row_number() OVER (PARTITION BY start ORDER BY n_orders DESC, product_id))::INT AS place, product_id, n_orders
FROM counts QUALIFY place <= 5
