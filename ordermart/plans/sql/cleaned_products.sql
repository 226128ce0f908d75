WITH raw AS (FROM products)
SELECT item_id, sku_id, product_group,
       CASE WHEN regexp_full_match(bundle_size, ${number_shape})
            THEN try_cast(bundle_size AS DOUBLE) END AS bundle_size
FROM (${cleaned_lookup})
