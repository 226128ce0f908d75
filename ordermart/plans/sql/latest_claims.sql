FROM (${line_claims})
QUALIFY row_number() OVER (
    PARTITION BY sub_order_id ORDER BY claim_completed_at DESC, row_id DESC
) = 1
