WITH wanted AS (SELECT * EXCLUDE (row_no) FROM (${full_refresh})),
touched_lines AS (
    SELECT sub_order_id FROM (${load_orders})
    UNION SELECT replace(sub_order_id, chr(9), '') FROM (${load_settlements})
    UNION SELECT replace(sub_order_id, chr(9), '') FROM (${load_refunds})
),
holders AS (
    SELECT order_id, sub_order_id FROM wanted
    UNION SELECT order_id, sub_order_id FROM (${current_order_lines})
)
FROM wanted
WHERE order_id IN (SELECT order_id FROM holders JOIN touched_lines USING (sub_order_id))
