WITH placed AS (
    SELECT l.order_id, amount_payable, p.province, p.city
    FROM (${paid_lines}) l JOIN (${correct_places}) p USING (sub_order_id)
    QUALIFY row_number() OVER (PARTITION BY sub_order_id ORDER BY p.province, p.city) = 1
),
totals AS (
    SELECT CASE grouping(province, city) WHEN 0 THEN 'city' WHEN 1 THEN 'province'
                ELSE 'total' END AS level,
           province, city, count(DISTINCT order_id) AS orders, count(*) AS lines,
           coalesce(sum(amount_payable), 0) AS amount
    FROM placed
    GROUP BY ROLLUP (province, city)
),
people AS (
    SELECT province, city, max(population) AS population FROM (${cleaned_cities}) GROUP BY ALL
)
SELECT totals.*, CASE WHEN population > 0 THEN amount / population END AS amount_per_10k
FROM totals LEFT JOIN people USING (province, city)
