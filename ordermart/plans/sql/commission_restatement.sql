WITH earlier AS (
    SELECT affiliate, date_trunc('month', settled_at)::DATE AS month,
           count(*) AS deals, sum(net_commission) AS commission
    FROM (${net_commissions}) GROUP BY ALL
),
later AS (
    WITH ${grown_stores}
    SELECT affiliate, date_trunc('month', settled_at)::DATE AS month,
           count(*) AS deals, sum(net_commission) AS commission
    FROM (${net_commissions}) GROUP BY ALL
)
SELECT affiliate, month,
       coalesce(e.deals, 0) AS deals_before, coalesce(l.deals, 0) AS deals_after,
       coalesce(e.commission, 0) AS commission_before,
       coalesce(l.commission, 0) AS commission_after,
       commission_after - commission_before AS difference
FROM earlier e FULL JOIN later l USING (affiliate, month)
WHERE deals_before <> deals_after OR difference <> 0
