WITH stored AS (${current_order_lines}), loaded AS (${load_orders}),
actions AS (
    SELECT sub_order_id,
           CASE WHEN s.order_id IS NULL THEN 'inserted'
                WHEN l.order_id IS NULL THEN 'untouched'
                WHEN (l.order_id, l.downloaded_at) >= (s.order_id, s.downloaded_at) THEN 'updated'
                ELSE 'stale' END AS action
    FROM stored s FULL JOIN loaded l USING (sub_order_id)
)
FROM stored JOIN actions USING (sub_order_id) WHERE action IN ('untouched', 'stale')
UNION ALL BY NAME
FROM loaded JOIN actions USING (sub_order_id) WHERE action IN ('inserted', 'updated')
