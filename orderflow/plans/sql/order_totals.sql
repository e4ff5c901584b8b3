SELECT order_no, count(*) AS n_lines, count(*) - count(amount) AS n_unpriced,
    coalesce(sum(amount), 0)::DOUBLE AS total_amount
FROM $priced_lines GROUP BY order_no
