WITH settled AS (
    FROM (${line_settlements})
    QUALIFY row_id = max(row_id) OVER (PARTITION BY sub_order_id, settled_at)
)
SELECT s.sub_order_id, settled_at, affiliate, commission,
       downloaded_at, status, amount_payable, refund_amount
FROM settled s
LEFT JOIN order_store o ON o.sub_order_id = s.sub_order_id AND downloaded_at <= settled_at
QUALIFY row_number() OVER (
    PARTITION BY s.row_id ORDER BY o.order_id DESC, downloaded_at DESC, o.row_id DESC
) = 1
