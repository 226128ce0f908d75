SELECT l.*, product_group, bundle_size
FROM (${paid_lines}) l JOIN (${classify_products}) USING (sub_order_id)
QUALIFY row_number() OVER (PARTITION BY sub_order_id ORDER BY product_group, bundle_size) = 1
