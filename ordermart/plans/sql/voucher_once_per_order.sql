SELECT order_id, sub_order_id, voucher_type,
       if(voucher_type IS NULL, '否', '是') AS used_voucher,
       CASE WHEN row_number() OVER (
           PARTITION BY order_id
           ORDER BY ordered_at DESC NULLS FIRST, sub_order_id DESC,
                    voucher_amount DESC NULLS FIRST, voucher_type DESC NULLS FIRST
       ) = 1 THEN voucher_amount END AS voucher_amount
FROM (${current_order_lines})
LEFT JOIN (${cleaned_coupons}) USING (order_id)
