-- Each distinct flat line with its place in the order of arrival.
SELECT *, customer_country AS country, row_number() OVER (ORDER BY batch_id, arrival_no, item_pos) AS arrival
FROM (SELECT DISTINCT * FROM batch_lines)
