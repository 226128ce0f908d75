SELECT DISTINCT order_id, item_id FROM (${paid_lines}) WHERE item_id IS NOT NULL
