WITH cells AS (${cleaned_order_rows}),
latest AS (
    SELECT * EXCLUDE (source_dir, source_file, source_seq, downloaded_at)
    FROM (SELECT *, ${download_time} AS downloaded_at FROM (${typed_except_amounts}))
    WHERE order_id IS NOT NULL AND sub_order_id IS NOT NULL AND downloaded_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sub_order_id
        ORDER BY order_id DESC, downloaded_at DESC, image_url DESC NULLS FIRST,
                 source_dir DESC, source_file DESC, source_seq DESC
    ) = 1
),
unrounded AS (
    SELECT COLUMNS(lambda c: NOT regexp_full_match(c, ${amount_names})),
           COLUMNS(${amount_names})::DOUBLE
    FROM latest
)
SELECT order_id, sub_order_id, status, ordered_at, paid_at, shipped_at, closed_at, item_id, sku_id,
       item_attributes, merchant_code, item_title, quantity, province, city, district, tracking_no,
       line_tracking_no, total_price, price, unit_price, list_price, purchase_price, amount_payable,
       shipping_fee, amount_received, points_used, rebate, staged_payment_status,
       staged_amount_paid, instalments, refund_status, refund_goods_status, refund_requested_at,
       refund_updated_at, refund_amount, refund_stage, refund_reason, return_required,
       return_tracking_no, discount_share, discount_amount, discount_detail, buyer_message,
       seller_note, seller_note_flag, buyer_reviewed, payment_txn_id, image_url, item_url,
       seller_reviewed, presale_ship_by, order_shipped_at, total_units, cod_fee, card_amount
FROM unrounded
