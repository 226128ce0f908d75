WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS holders FROM (${basket_contents})
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS baskets,
       count(*) / a.holders AS confidence_a, count(*) / b.holders AS confidence_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.holders * b.holders) AS lift
FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.holders, b.holders
HAVING count(*) >= 3
