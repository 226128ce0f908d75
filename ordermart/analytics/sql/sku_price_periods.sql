WITH prices AS (
    SELECT item_id, coalesce(sku_id, '-') AS sku_id, ordered_at::DATE AS day,
           purchase_price AS day_price, count(*) AS sold
    FROM (${current_order_lines})
    WHERE item_id IS NOT NULL AND ordered_at IS NOT NULL AND purchase_price IS NOT NULL
    GROUP BY ALL
),
daily AS (
    SELECT *, sum(sold) OVER (PARTITION BY item_id, sku_id, day) AS day_lines
    FROM prices
    QUALIFY row_number() OVER (PARTITION BY item_id, sku_id, day ORDER BY sold DESC, day_price) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY item_id, sku_id ORDER BY day)
              - row_number() OVER (PARTITION BY item_id, sku_id, day_price ORDER BY day) AS run
    FROM daily
)
SELECT item_id, sku_id, min(day) AS first_day, max(day) AS last_day, day_price AS price,
       sum(day_lines)::BIGINT AS lines,
       lag(day_price) OVER (PARTITION BY item_id, sku_id ORDER BY min(day)) AS previous_price
FROM runs
GROUP BY item_id, sku_id, day_price, run
