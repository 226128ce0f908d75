WITH daily AS (
    SELECT item_id, paid_at::DATE AS day, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM (${paid_lines})
    WHERE item_id IS NOT NULL
    GROUP BY ALL
)
SELECT d.item_id, d.day, d.units,
       (sum(e.units) FILTER (d.day - e.day < 7))::BIGINT AS units_7d,
       (sum(e.units) FILTER (d.day - e.day < 28))::BIGINT AS units_28d,
       min(nullif(d.day - e.day, 0))::INTEGER AS days_since_sale
FROM daily d JOIN daily e ON e.item_id = d.item_id AND e.day <= d.day
GROUP BY ALL
