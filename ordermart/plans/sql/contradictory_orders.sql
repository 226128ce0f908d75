SELECT order_id, finding, lines
FROM (
    SELECT order_id, count(*) AS lines, unnest([
        if(count(DISTINCT shop) > 1, 'differing shop', NULL),
        if(count(DISTINCT ordered_at) > 1, 'differing ordered_at', NULL),
        if(count(DISTINCT total_price) > 1, 'differing total_price', NULL),
        if(count(DISTINCT shipping_fee) > 1, 'differing shipping_fee', NULL),
        if(count(DISTINCT discount_detail) > 1, 'differing discount_detail', NULL),
        if(bool_or(paid_at < ordered_at), 'paid_at before ordered_at', NULL),
        if(bool_or(shipped_at < paid_at), 'shipped_at before paid_at', NULL),
        if(bool_or(closed_at < shipped_at), 'closed_at before shipped_at', NULL),
        if(bool_or(refund_updated_at < refund_requested_at),
           'refund_updated_at before refund_requested_at', NULL)
    ]) AS finding
    FROM (${current_order_lines})
    GROUP BY order_id
)
WHERE finding IS NOT NULL
