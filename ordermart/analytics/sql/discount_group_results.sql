WITH offers AS (
    SELECT order_id, min(discount_group) AS discount_group, max(voucher_type) AS voucher_type,
           max(voucher_amount) AS voucher
    FROM (${cleaned_coupons})
    GROUP BY ALL
),
placed AS (
    SELECT order_id, bool_or(paid_at IS NOT NULL) AS paid,
           bool_or(refund_amount IS NOT NULL) AS refunded,
           sum(amount_payable) FILTER (paid_at IS NOT NULL) AS amount
    FROM (${current_order_lines})
    GROUP BY ALL
)
SELECT discount_group, voucher_type IS NOT NULL AS used_voucher, count(*) AS orders,
       count(*) FILTER (paid) AS paid_orders, count(*) FILTER (refunded) AS refunded_orders,
       coalesce(sum(amount), 0) AS paid_amount,
       coalesce(sum(voucher) FILTER (paid), 0) AS voucher_cost
FROM placed LEFT JOIN offers USING (order_id)
GROUP BY ALL
