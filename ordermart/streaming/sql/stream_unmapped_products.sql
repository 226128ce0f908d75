SELECT item_id, sku_id, min(downloaded_at) AS first_seen_at, max(downloaded_at) AS last_seen_at,
       first(order_id ORDER BY downloaded_at, row_id) AS order_id,
       first(item_title ORDER BY downloaded_at, row_id) AS item_title
FROM (SELECT * REPLACE (coalesce(sku_id, '-') AS sku_id) FROM order_store)
ANTI JOIN (FROM (${cleaned_products}) WHERE product_group IS NOT NULL) USING (item_id, sku_id)
WHERE item_id IS NOT NULL
GROUP BY item_id, sku_id
