WITH texts AS (
    SELECT sub_order_id, downloaded_at AS known_at,
           row_number() OVER (
               PARTITION BY sub_order_id ORDER BY order_id DESC, downloaded_at DESC, row_id DESC
           ) AS age,
           arg_max(downloaded_at, (order_id, downloaded_at, row_id)) OVER (
               PARTITION BY sub_order_id
           ) AS lost_at,
           COLUMNS(['shop', 'ordered_at', 'paid_at', 'shipped_at', 'item_id', 'sku_id', 'quantity',
                    'province', 'city', 'district', 'purchase_price', 'amount_payable'])::VARCHAR
    FROM order_store
)
SELECT sub_order_id, column_name, last_known_value, known_at
FROM (
    UNPIVOT texts ON COLUMNS(* EXCLUDE (sub_order_id, known_at, age, lost_at))
    INTO NAME column_name VALUE last_known_value
)
WHERE age = 1 OR known_at < lost_at
QUALIFY age = min(age) OVER (PARTITION BY sub_order_id, column_name) AND age > 1
