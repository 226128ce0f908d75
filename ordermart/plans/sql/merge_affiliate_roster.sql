WITH listed AS (
    FROM (${cleaned_affiliates})
    QUALIFY row_number() OVER (
        PARTITION BY affiliate ORDER BY affiliate_tier DESC NULLS LAST, channel DESC NULLS LAST
    ) = 1
)
SELECT affiliate, affiliate_tier, channel, leader, net_deal_amount,
       CASE WHEN r.affiliate IS NULL THEN 'untouched' WHEN l.affiliate IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM listed l FULL JOIN (${report_affiliate_roster}) r USING (affiliate)
