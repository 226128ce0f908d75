WITH items AS (
    SELECT item_id, sum(coalesce(amount_payable, 0) - coalesce(refund_amount, 0)) AS amount
    FROM (${paid_lines})
    WHERE item_id IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER along AS "position", sum(amount) OVER along AS so_far,
           sum(amount) OVER () AS total
    FROM items
    WHERE amount > 0
    WINDOW along AS (ORDER BY amount DESC, item_id)
)
SELECT item_id, amount, "position", so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN so_far - amount < 0.80 * total THEN 'A'
            WHEN so_far - amount < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
