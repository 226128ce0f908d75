WITH months AS (SELECT make_date(2024, n::INTEGER, 1) AS month FROM range(1, 9) numbers(n)),
states AS (
    FROM months JOIN order_store ON downloaded_at < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY month, sub_order_id ORDER BY order_id DESC, downloaded_at DESC, row_id DESC
    ) = 1
)
SELECT month, shop, status, count(*) AS lines, coalesce(sum(amount_payable), 0) AS amount,
       coalesce(sum(refund_amount), 0) AS refunds
FROM states
GROUP BY ALL
