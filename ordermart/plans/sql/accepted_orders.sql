WITH cells AS (${cleaned_order_rows})
SELECT * EXCLUDE (image_url, item_url, seller_reviewed, presale_ship_by, order_shipped_at,
                  total_units, cod_fee, card_amount)
FROM (SELECT *, ${download_time} AS downloaded_at FROM (${typed_rows}))
WHERE order_id IS NOT NULL AND sub_order_id IS NOT NULL AND downloaded_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sub_order_id
    ORDER BY order_id DESC, downloaded_at DESC, source_dir DESC, source_file DESC, source_seq DESC
) = 1
