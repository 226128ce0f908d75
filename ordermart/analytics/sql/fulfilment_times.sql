WITH spans AS (
    SELECT shop, unnest(['pay', 'ship', 'close']) AS stage,
           epoch(unnest([paid_at - ordered_at, shipped_at - paid_at, closed_at - shipped_at]))
           AS took
    FROM (${current_order_lines})
)
SELECT shop, stage, count(*) FILTER (took >= 0) AS lines,
       count(*) FILTER (took < 0) AS negative_lines,
       avg(took) FILTER (took >= 0) AS mean_seconds,
       quantile_cont(took, 0.5) FILTER (took >= 0) AS p50_seconds,
       quantile_cont(took, 0.9) FILTER (took >= 0) AS p90_seconds,
       quantile_cont(took, 0.99) FILTER (took >= 0) AS p99_seconds
FROM spans
WHERE took IS NOT NULL
GROUP BY ALL
