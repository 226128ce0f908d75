WITH items AS (
    SELECT shop, date_trunc('month', paid_at)::DATE AS month, item_id,
           last(item_title ORDER BY paid_at, sub_order_id) AS item_title,
           coalesce(sum(amount_payable), 0) AS amount, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM (${paid_lines})
    WHERE item_id IS NOT NULL
    GROUP BY ALL
)
SELECT shop, month,
       (row_number() OVER (PARTITION BY shop, month ORDER BY amount DESC, item_id))::INTEGER
       AS "position",
       item_id, item_title, amount, units
FROM items
QUALIFY "position" <= 10
