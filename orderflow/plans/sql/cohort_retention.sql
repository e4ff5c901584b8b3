WITH placed AS (
    SELECT *, date_trunc('month', min(day) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM $valued_orders WHERE customer_id IS NOT NULL AND day IS NOT NULL
), cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY cohort_month)
SELECT
    cohort_month, date_diff('month', cohort_month, day)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS n_active, n_active / cohort_size AS retention, sum(amount)::DOUBLE AS revenue
FROM placed JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
