WITH contents AS (${basket_contents}),
twos AS (
    SELECT a.order_id, [a.item_id, b.item_id] AS items
    FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.item_id < b.item_id
    QUALIFY count(*) OVER (PARTITION BY a.item_id, b.item_id) >= 5
),
threes AS (
    SELECT a.order_id, list_append(a.items, item_id) AS items
    FROM twos a JOIN contents b ON a.order_id = b.order_id AND a.items[-1] < item_id
    QUALIFY count(*) OVER (PARTITION BY a.items, item_id) >= 5
),
fours AS (
    SELECT a.order_id, list_append(a.items, item_id) AS items
    FROM threes a JOIN contents b ON a.order_id = b.order_id AND a.items[-1] < item_id
    QUALIFY count(*) OVER (PARTITION BY a.items, item_id) >= 5
)
SELECT array_to_string(items, ',') AS item_ids, len(items)::INTEGER AS set_size,
       count(*) AS baskets, count(*) / (SELECT count(DISTINCT order_id) FROM contents) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY items
