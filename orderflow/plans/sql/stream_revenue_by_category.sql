SELECT category, count(*) AS n_items, sum(TRY_CAST(line_total::VARCHAR AS DECIMAL(18, 2)))::DOUBLE AS revenue
FROM $sent_items GROUP BY category
