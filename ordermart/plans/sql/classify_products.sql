SELECT order_id, sub_order_id, item_id, sku_id, product_group, bundle_size
FROM (SELECT * REPLACE (coalesce(sku_id, '-') AS sku_id) FROM (${current_order_lines}))
LEFT JOIN (${cleaned_products}) USING (item_id, sku_id)
