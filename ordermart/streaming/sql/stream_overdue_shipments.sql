WITH raised AS (
    SELECT sub_order_id, shop, paid_at, downloaded_at AS raised_at
    FROM order_store
    WHERE shipped_at IS NULL AND closed_at IS NULL AND downloaded_at > paid_at + INTERVAL 48 HOUR
    QUALIFY row_number() OVER (PARTITION BY sub_order_id ORDER BY downloaded_at, row_id) = 1
)
SELECT *, (
    SELECT min(downloaded_at)
    FROM order_store o
    WHERE o.sub_order_id = raised.sub_order_id AND downloaded_at > raised_at
      AND (shipped_at IS NOT NULL OR closed_at IS NOT NULL)
) AS cleared_at
FROM raised
