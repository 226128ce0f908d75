WITH RECURSIVE aliases AS (
    FROM (${cleaned_place_aliases})
    WHERE mapped_province IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY alias_key ORDER BY mapped_province, mapped_city) = 1
),
lines AS (${current_order_lines}),
walk AS (
    SELECT sub_order_id, coalesce(mapped_province, province) AS p,
           CASE WHEN mapped_province IS NULL THEN city ELSE mapped_city END AS c,
           (p IS DISTINCT FROM province OR c IS DISTINCT FROM city)::INTEGER AS changes,
           []::VARCHAR[] AS used, false AS looped
    FROM lines LEFT JOIN aliases ON alias_key = province || district
    UNION ALL
    SELECT sub_order_id, mapped_province, mapped_city, changes + 1,
           list_append(used, alias_key), list_contains(used, alias_key)
    FROM walk JOIN aliases ON alias_key = p || c
    WHERE NOT looped AND (mapped_province <> p OR mapped_city IS DISTINCT FROM c)
)
SELECT sub_order_id, if(looped, province, p) AS province, if(looped, city, c) AS city,
       if(looped, NULL, walk.changes) AS changes, looped AS in_loop
FROM walk JOIN lines USING (sub_order_id)
QUALIFY walk.changes = max(walk.changes) OVER (PARTITION BY sub_order_id)
