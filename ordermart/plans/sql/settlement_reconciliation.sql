SELECT sub_order_id, finding, affiliate, commission, returned_commission
FROM (
    SELECT sub_order_id, affiliate, commission, returned_commission, unnest([
        CASE WHEN s.row_id IS NOT NULL AND l.order_id IS NULL THEN 'no_line' END,
        CASE WHEN c.row_id IS NOT NULL AND s.row_id IS NULL THEN 'no_settlement' END,
        CASE WHEN l.order_id <> s.order_id THEN 'other_order' END,
        CASE WHEN amount_payable <> deal_amount THEN 'other_amount' END,
        CASE WHEN returned_commission > commission THEN 'over_returned' END,
        CASE WHEN refund_amount > 0 AND s.row_id IS NOT NULL AND c.row_id IS NULL
             THEN 'unclaimed_refund' END
    ]) AS finding
    FROM (${latest_settlements}) s
    FULL JOIN (${latest_claims}) c USING (sub_order_id)
    FULL JOIN (${current_order_lines}) l USING (sub_order_id)
)
WHERE finding IS NOT NULL
