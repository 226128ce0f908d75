SELECT l.*, d.affiliate, leader, settled_at, net_deal_amount, net_commission, net_service_fee,
       c.* EXCLUDE (order_id), affiliate_tier, channel
FROM (${current_order_lines}) l
LEFT JOIN (${net_commissions}) d ON d.sub_order_id = l.sub_order_id
LEFT JOIN (${cleaned_coupons}) c ON c.order_id = l.order_id
LEFT JOIN (${cleaned_affiliates}) a ON a.affiliate IS NOT DISTINCT FROM d.affiliate
