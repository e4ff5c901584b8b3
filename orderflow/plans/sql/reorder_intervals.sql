WITH gaps AS (
    SELECT customer_id,
        lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at) AS previous_at,
        (epoch_us(created_at) - epoch_us(previous_at)) / 36e8 AS gap
    FROM stored_orders WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY gap IS NOT NULL
)
SELECT
    segment, count(DISTINCT customer_id) AS n_customers, count(*) AS n_gaps, avg(gap) AS mean_hours,
    list_sort(list(gap))[ceil(50 * count(*) / 100)::BIGINT] AS p50_hours,
    list_sort(list(gap))[ceil(90 * count(*) / 100)::BIGINT] AS p90_hours
FROM gaps LEFT JOIN stored_customers USING (customer_id) GROUP BY segment
