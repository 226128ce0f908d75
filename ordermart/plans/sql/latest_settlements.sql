FROM (${line_settlements})
QUALIFY row_number() OVER (PARTITION BY sub_order_id ORDER BY settled_at DESC, row_id DESC) = 1
