WITH monthly AS (
    SELECT affiliate, date_trunc('month', settled_at)::DATE AS month, count(*) AS deals,
           count(*) FILTER (has_claim) AS claimed_deals, sum(net_deal_amount) AS net_deal_amount,
           sum(net_commission) AS net_commission, sum(net_service_fee) AS net_service_fee
    FROM (${net_commissions})
    GROUP BY ALL
)
SELECT *, sum(net_commission) OVER (PARTITION BY affiliate ORDER BY month) AS commission_to_date
FROM monthly
