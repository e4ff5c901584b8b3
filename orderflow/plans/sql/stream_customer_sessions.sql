WITH marked AS (
    SELECT *,
        epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at)) AS pause
    FROM (SELECT DISTINCT customer_id, order_id, created_at FROM $accepted WHERE created_at IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY customer_id ORDER BY created_at) AS session_no
    FROM marked
)
SELECT customer_id, min(created_at) AS session_start, max(created_at) AS session_end,
    count(DISTINCT order_id) AS n_orders
FROM numbered GROUP BY customer_id, session_no
