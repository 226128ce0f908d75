WITH raw AS (FROM coupons)
SELECT order_id, coupon_info, coupon_type, discount_group, voucher_type,
       CASE WHEN regexp_full_match(voucher_amount, ${number_shape})
            THEN try_cast(trim(voucher_amount, ' ' || chr(9)) AS DECIMAL(19, 2))
       END AS voucher_amount
FROM (${cleaned_lookup})
