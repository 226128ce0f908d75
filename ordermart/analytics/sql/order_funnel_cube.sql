WITH marked AS (
    SELECT *, date_trunc('month', ordered_at)::DATE AS month,
           sub_order_id IN (SELECT sub_order_id FROM (${line_settlements})) AS is_affiliate
    FROM (${current_order_lines})
)
SELECT grouping(shop, month, is_affiliate)::INTEGER AS level, shop, month, is_affiliate,
       count(*) AS lines, count(paid_at) AS paid, count(shipped_at) AS shipped,
       count(closed_at) AS closed, count(refund_amount) AS refunded
FROM marked
GROUP BY CUBE (shop, month, is_affiliate)
HAVING count(*) > 0
