WITH spelled AS (
    SELECT affiliate, count(*) AS deals, sum(net_commission) AS net_commission
    FROM (${net_commissions})
    GROUP BY ALL
)
SELECT *, first_value(affiliate) OVER (alike ORDER BY deals DESC, affiliate) AS usual_spelling,
       count(*) OVER alike AS spellings, sum(net_commission) OVER alike AS combined_commission
FROM spelled
WINDOW alike AS (PARTITION BY lower(regexp_replace(affiliate, '[\s\p{Z}]', '', 'g')))
QUALIFY spellings > 1
