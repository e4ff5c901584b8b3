WITH points AS (
    SELECT p.category, ln(i.unit_price / p.unit_price) AS x, ln(quantity) AS y
    FROM stored_order_items i JOIN product_catalog p USING (product_id)
    WHERE quantity > 0 AND i.unit_price > 0 AND p.unit_price > 0 AND isfinite(i.unit_price) AND isfinite(p.unit_price)
)
SELECT
    category, count(*) AS n_lines,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared
FROM points GROUP BY category
