FROM (${current_order_lines}) WHERE paid_at IS NOT NULL
