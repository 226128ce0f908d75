WITH monthly AS (
    SELECT product_group, date_trunc('month', paid_at)::DATE AS month, count(*) AS lines,
           coalesce(sum(amount_payable), 0) AS amount,
           sum(coalesce(quantity, 0) * coalesce(bundle_size, 1)) AS pieces
    FROM (${grouped_paid_lines})
    GROUP BY ALL
)
SELECT m.*, m.amount::DOUBLE / nullif(p.amount, 0)::DOUBLE AS growth_ratio
FROM monthly m
LEFT JOIN monthly p
  ON p.product_group IS NOT DISTINCT FROM m.product_group AND p.month + INTERVAL 1 MONTH = m.month
