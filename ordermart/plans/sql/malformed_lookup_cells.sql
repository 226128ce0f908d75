WITH cells AS (
    SELECT 'coupons' AS lookup, order_id AS key_1, NULL::VARCHAR AS key_2,
           'voucher_amount' AS column_name, 'money' AS problem, voucher_amount AS cell
    FROM (WITH raw AS (FROM coupons) FROM (${cleaned_lookup}))
    UNION ALL
    SELECT 'cities', province, city, unnest(['population', 'latitude', 'longitude']), 'number',
           unnest([population, latitude, longitude])
    FROM (WITH raw AS (FROM cities) FROM (${cleaned_lookup}))
    UNION ALL
    SELECT 'products', item_id, sku_id, 'bundle_size', 'number', bundle_size
    FROM (WITH raw AS (FROM products) FROM (${cleaned_lookup}))
)
FROM cells
WHERE NOT regexp_full_match(cell, ${number_shape})
   OR cell IS NOT NULL AND problem = 'money'
      AND try_cast(trim(cell, ' ' || chr(9)) AS DECIMAL(19, 2)) IS NULL
