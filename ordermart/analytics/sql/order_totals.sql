WITH vouchers AS (
    SELECT order_id, max(voucher_amount) AS voucher FROM (${cleaned_coupons}) GROUP BY ALL
)
SELECT order_id, min(shop) AS shop, min(ordered_at) AS ordered_at, count(*) AS lines,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount_payable), 0) AS amount,
       coalesce(sum(refund_amount), 0) AS refunds, coalesce(max(shipping_fee), 0) AS shipping_fee,
       coalesce(max(voucher), 0) AS voucher_amount, coalesce(sum(line_cost), 0) AS affiliate_cost
FROM (${costed_lines}) LEFT JOIN vouchers USING (order_id)
GROUP BY order_id
