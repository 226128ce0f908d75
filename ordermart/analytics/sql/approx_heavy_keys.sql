WITH counted(kind, key_value) AS (
    SELECT 'item', item_id FROM order_store
    UNION ALL SELECT 'city', city FROM order_store
    UNION ALL SELECT 'affiliate', affiliate FROM settlement_store
)
SELECT kind, key_value, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY kind))::BIGINT AS total_rows
FROM counted
WHERE key_value IS NOT NULL
GROUP BY kind, key_value
QUALIFY 100 * estimated_rows >= total_rows
