WITH deals AS (
    SELECT *, count(*) OVER (PARTITION BY affiliate) AS n,
           row_number() OVER (PARTITION BY affiliate ORDER BY sha256(sub_order_id)) AS draw
    FROM (${net_commissions})
)
SELECT sub_order_id, affiliate, settled_at, net_commission, n / ceil(n / 20) AS weight
FROM deals
WHERE draw <= ceil(n / 20)
