SELECT l.*, net_commission + net_service_fee AS line_cost
FROM (${current_order_lines}) l LEFT JOIN (${net_commissions}) USING (sub_order_id)
