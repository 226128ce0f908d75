SELECT * REPLACE (replace(sub_order_id, chr(9), '') AS sub_order_id,
                  replace(order_id, chr(9), '') AS order_id)
FROM settlement_store
WHERE sub_order_id IS NOT NULL
