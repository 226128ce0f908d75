WITH aliases AS (${cleaned_place_aliases}),
by_district AS (
    SELECT order_id, sub_order_id, district,
           coalesce(mapped_province, province) AS province,
           CASE WHEN mapped_province IS NULL THEN city ELSE mapped_city END AS city
    FROM (${current_order_lines})
    LEFT JOIN aliases ON alias_key = province || district
),
by_city AS (
    SELECT order_id, sub_order_id, district,
           coalesce(mapped_province, province) AS province,
           CASE WHEN mapped_province IS NULL THEN city ELSE mapped_city END AS city
    FROM by_district
    LEFT JOIN aliases ON alias_key = province || city
)
SELECT order_id, sub_order_id, province, city, district, province_abbr, latitude, longitude
FROM by_city
LEFT JOIN (${cleaned_cities}) USING (province, city)
