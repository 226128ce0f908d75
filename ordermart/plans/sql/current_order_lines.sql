SELECT * EXCLUDE (row_id)
FROM order_store
QUALIFY row_number() OVER (
    PARTITION BY sub_order_id ORDER BY order_id DESC, downloaded_at DESC, row_id DESC
) = 1
