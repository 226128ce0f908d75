SELECT * REPLACE (replace(sub_order_id, chr(9), '') AS sub_order_id)
FROM refund_store
WHERE sub_order_id IS NOT NULL
