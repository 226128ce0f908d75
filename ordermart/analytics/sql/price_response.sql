WITH points AS (
    SELECT product_group, ln(purchase_price::DOUBLE / list_price::DOUBLE) AS x, ln(quantity) AS y
    FROM (${grouped_paid_lines})
    WHERE quantity > 0 AND purchase_price > 0 AND list_price > 0
)
SELECT product_group, count(*) AS lines,
       CASE WHEN max(x) - min(x) >= 0.001 THEN regr_slope(y, x) END AS elasticity,
       CASE WHEN max(x) - min(x) >= 0.001 THEN regr_intercept(y, x) END AS intercept
FROM points
GROUP BY ALL
