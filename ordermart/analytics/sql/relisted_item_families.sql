WITH held AS (
    SELECT DISTINCT item_id AS member, merchant_code AS link
    FROM (${current_order_lines})
    WHERE item_id IS NOT NULL
),
families AS (SELECT member AS item_id, group_id AS family_id FROM (${linked_groups})),
elected AS (
    SELECT family_id, product_group AS family_group
    FROM families JOIN (${cleaned_products}) USING (item_id)
    WHERE product_group IS NOT NULL
    GROUP BY family_id, product_group
    QUALIFY row_number() OVER (
        PARTITION BY family_id ORDER BY count(DISTINCT item_id) DESC, product_group
    ) = 1
)
SELECT item_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_items, family_group
FROM families LEFT JOIN elected USING (family_id)
