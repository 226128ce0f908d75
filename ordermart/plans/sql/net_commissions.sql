SELECT sub_order_id, s.shop, item_id, affiliate, leader, plan_name, settled_at,
       c.row_id IS NOT NULL AS has_claim,
       coalesce(deal_amount, 0) - coalesce(returned_deal_amount, 0) AS net_deal_amount,
       coalesce(commission, 0) - coalesce(returned_commission, 0) AS net_commission,
       coalesce(service_fee, 0) - coalesce(returned_service_fee, 0) AS net_service_fee
FROM (${latest_settlements}) s
LEFT JOIN (${latest_claims}) c USING (sub_order_id)
