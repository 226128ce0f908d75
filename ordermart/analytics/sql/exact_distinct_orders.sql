SELECT shop, level, period_start, count(DISTINCT order_id) AS orders,
       count(DISTINCT sub_order_id) AS lines, count(DISTINCT item_id) AS item_count
FROM (
    SELECT shop, order_id, sub_order_id, item_id, unnest(['day', 'month', 'all']) AS level,
           unnest([ordered_at::DATE, date_trunc('month', ordered_at)::DATE, NULL]) AS period_start
    FROM order_store
    WHERE ordered_at IS NOT NULL
)
GROUP BY ALL
