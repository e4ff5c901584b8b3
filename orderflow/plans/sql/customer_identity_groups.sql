WITH RECURSIVE sightings AS (
    SELECT DISTINCT customer_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM (SELECT customer_id, email FROM stored_customers UNION ALL SELECT customer_id, email FROM batch_lines)
    WHERE customer_id IS NOT NULL
), links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM sightings a JOIN sightings b USING (address) WHERE address NOT IN ('', 'none@unknown.example')
), reachable AS (
    SELECT customer_id, customer_id AS reached FROM sightings
    UNION
    SELECT customer_id, other FROM reachable JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY customer_id
