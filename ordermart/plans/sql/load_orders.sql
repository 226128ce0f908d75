SELECT shop, order_id, sub_order_id, status, ordered_at, paid_at, shipped_at, closed_at, item_id,
       sku_id, item_attributes, merchant_code, item_title, quantity, province, city, district,
       tracking_no, line_tracking_no, total_price, price, unit_price, list_price, purchase_price,
       amount_payable, shipping_fee, amount_received, points_used, rebate, staged_payment_status,
       staged_amount_paid, instalments, refund_status, refund_goods_status, refund_requested_at,
       refund_updated_at, refund_amount, refund_stage, refund_reason, return_required,
       return_tracking_no, discount_share, discount_amount, discount_detail, buyer_message,
       seller_note, seller_note_flag, buyer_reviewed, payment_txn_id, downloaded_at
FROM (${accepted_orders})
