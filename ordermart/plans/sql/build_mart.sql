WITH joined AS (
    SELECT l.order_id, l.sub_order_id, status, ordered_at, paid_at, shipped_at, closed_at,
           g.province, g.city, l.district, l.item_id, p.sku_id, quantity, purchase_price,
           amount_payable, refund_requested_at, refund_updated_at, refund_amount, refund_reason,
           buyer_reviewed, affiliate, leader, settled_at, net_deal_amount, net_commission,
           net_service_fee, coupon_info, coupon_type, discount_group, voucher_type,
           affiliate_tier, channel,
           if(paid_at IS NULL, '否', '是') AS is_paid,
           if(settled_at IS NULL, '否', '是') AS is_affiliate,
           if(shipped_at IS NULL, '否', '是') AS is_shipped,
           if(refund_amount IS NULL, '否', '是') AS is_refunded,
           if(closed_at IS NULL, '否', '是') AS is_closed,
           if(voucher_type IS NULL, '否', '是') AS used_voucher,
           province_abbr, latitude, longitude, product_group, bundle_size, voucher_amount
    FROM (${promoted_lines}) l
    JOIN (${correct_places}) g ON g.sub_order_id = l.sub_order_id
    JOIN (${classify_products}) p ON p.sub_order_id = l.sub_order_id
),
numbered AS (
    SELECT row_number() OVER (
               ORDER BY ordered_at, order_id, sub_order_id, voucher_amount, affiliate_tier,
                        bundle_size, channel, city, coupon_info, coupon_type, discount_group,
                        latitude, longitude, product_group, province, province_abbr,
                        used_voucher, voucher_type
           ) - 1 AS row_no, *
    FROM joined
)
SELECT * REPLACE (
    CASE WHEN row_no = max(row_no) OVER (PARTITION BY order_id) THEN voucher_amount END
    AS voucher_amount
)
FROM numbered
