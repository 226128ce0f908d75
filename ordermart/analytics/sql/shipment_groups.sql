WITH held AS (
    SELECT DISTINCT *
    FROM (SELECT order_id AS member, unnest([tracking_no, line_tracking_no]) AS link
          FROM (${current_order_lines}))
    WHERE link <> '无需物流'
),
grouped AS (${linked_groups}),
sizes AS (
    SELECT group_id, count(DISTINCT member) AS group_orders, count(DISTINCT link) AS group_parcels
    FROM grouped JOIN held USING (member)
    GROUP BY ALL
)
SELECT member AS order_id, sizes.* FROM grouped JOIN sizes USING (group_id)
