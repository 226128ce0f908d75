SELECT shop, order_id, sub_order_id, claim_status, order_settled_at, claim_completed_at,
       returned_deal_amount, returned_service_fee, returned_commission
FROM (${accepted_refunds})
