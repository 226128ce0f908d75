FROM order_store
QUALIFY row_number() OVER (
    PARTITION BY sub_order_id, downloaded_at ORDER BY order_id DESC, row_id DESC
) = 1
