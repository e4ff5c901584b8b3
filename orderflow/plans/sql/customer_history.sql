WITH observations AS (
    SELECT customer_id, full_name, email, country, device, segment, age, arrival, arrival_no
    FROM $flat_lines WHERE customer_id IS NOT NULL
    UNION ALL BY NAME
    SELECT *, 0 AS arrival FROM stored_customers
), openings AS (
    SELECT *, struct_pack(full_name, email, country, device, segment, age) AS attributes
    FROM observations
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY customer_id ORDER BY arrival)
)
SELECT
    customer_id, full_name, email, country, device, segment, age,
    row_number() OVER versions AS version_no,
    arrival_no AS from_arrival_no,
    lead(arrival_no) OVER versions AS to_arrival_no,
    lead(arrival) OVER versions IS NULL AS is_current
FROM openings
WINDOW versions AS (PARTITION BY customer_id ORDER BY arrival)
