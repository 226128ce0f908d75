WITH deals AS (
    SELECT *, date_trunc('month', min(settled_at) OVER (PARTITION BY affiliate))::DATE
              AS cohort_month
    FROM (${net_commissions})
),
cohorts AS (SELECT cohort_month, count(DISTINCT affiliate) AS cohort_size FROM deals GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, settled_at::DATE)::INTEGER AS months_since,
       cohort_size, count(DISTINCT affiliate) AS active_affiliates,
       count(DISTINCT affiliate) / cohort_size AS retention, sum(net_commission) AS net_commission
FROM deals JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
