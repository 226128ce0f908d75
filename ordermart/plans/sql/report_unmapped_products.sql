SELECT item_id, sku_id, order_id FROM (${build_mart}) WHERE product_group IS NULL
