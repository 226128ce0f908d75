WITH missing(kind, key_1, key_2, sub_order_id) AS (
    SELECT 'place', province, city, sub_order_id
    FROM (${correct_places}) WHERE province_abbr IS NULL
    UNION
    SELECT 'product', item_id, sku_id, sub_order_id
    FROM (${classify_products}) WHERE product_group IS NULL
),
entries AS (
    SELECT kind, key_1, key_2, count(*) AS lines, count(DISTINCT order_id) AS orders,
           coalesce(sum(amount_payable), 0) AS amount
    FROM missing JOIN (${current_order_lines}) USING (sub_order_id)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY amount DESC, key_1, key_2) AS priority
FROM entries
