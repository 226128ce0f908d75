SELECT shop, affiliate, leader, plan_name, created_at, received_at, settled_at, item_id,
       deal_quantity, deal_amount, commission, service_fee, order_id, sub_order_id
FROM (${accepted_settlements})
