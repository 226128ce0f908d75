SELECT order_id, ordered_at, discount_detail FROM (${promoted_lines}) WHERE discount_group IS NULL
