WITH details AS (
    SELECT order_id, min(discount_detail) AS detail FROM (${current_order_lines}) GROUP BY ALL
),
listed AS (SELECT order_id, trim(unnest(string_split(detail, ';')), ' ') AS entry FROM details),
parts AS (
    SELECT order_id,
           if(contains(entry, ':'), regexp_extract(entry, '(?s)^(.*):', 1), entry) AS promotion,
           regexp_extract(entry, ':([^:]*)$', 1) AS written
    FROM listed
    WHERE entry <> ''
),
priced AS (
    SELECT *, CASE WHEN regexp_full_match(written, ${number_shape})
                   THEN try_cast(trim(written, ' ' || chr(9)) AS DECIMAL(19, 2)) END AS given
    FROM parts
)
SELECT promotion, count(DISTINCT order_id) AS orders, count(*) AS entries,
       count(*) - count(given) AS unpriced_entries, coalesce(sum(given), 0) AS amount
FROM priced
GROUP BY ALL
