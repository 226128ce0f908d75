WITH deals AS (
    SELECT *, sum(net_deal_amount) OVER (PARTITION BY leader, affiliate) AS own_amount
    FROM (${net_commissions})
)
SELECT leader, count(*) AS deals, count(DISTINCT affiliate) AS affiliates,
       sum(net_deal_amount) AS net_deal_amount, sum(net_commission + net_service_fee) AS cost,
       avg(has_claim::INTEGER) AS claim_rate,
       first(affiliate ORDER BY own_amount DESC, affiliate) AS top_affiliate,
       CASE WHEN sum(net_deal_amount) > 0
            THEN max(own_amount)::DOUBLE / sum(net_deal_amount)::DOUBLE END AS top_share
FROM deals
GROUP BY leader
