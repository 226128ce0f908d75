WITH starts AS (
    SELECT sub_order_id, downloaded_at AS valid_from,
           order_id, status, amount_payable, refund_status, refund_amount
    FROM (${line_versions})
    QUALIFY (order_id, status, amount_payable, refund_status, refund_amount) IS DISTINCT FROM
            lag((order_id, status, amount_payable, refund_status, refund_amount))
            OVER (PARTITION BY sub_order_id ORDER BY downloaded_at)
)
SELECT sub_order_id, (row_number() OVER along)::INTEGER AS period_no,
       valid_from, lead(valid_from) OVER along AS valid_to, * EXCLUDE (sub_order_id, valid_from)
FROM starts
WINDOW along AS (PARTITION BY sub_order_id ORDER BY valid_from)
