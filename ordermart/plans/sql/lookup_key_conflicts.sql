WITH entries(lookup, key_1, key_2, has_null) AS (
    SELECT 'coupons', order_id, NULL, order_id IS NULL FROM (${cleaned_coupons})
    UNION ALL
    SELECT 'affiliates', affiliate, NULL, affiliate IS NULL FROM (${cleaned_affiliates})
    UNION ALL
    SELECT 'place_aliases', alias_key, NULL, alias_key IS NULL FROM (${cleaned_place_aliases})
    UNION ALL
    SELECT 'cities', province, city, province || city IS NULL FROM (${cleaned_cities})
    UNION ALL
    SELECT 'products', item_id, sku_id, item_id || sku_id IS NULL FROM (${cleaned_products})
)
SELECT lookup, key_1, key_2, count(*) AS lookup_rows,
       if(has_null, 'null_key', 'repeated') AS problem
FROM entries
GROUP BY lookup, key_1, key_2, has_null
HAVING has_null OR count(*) > 1
