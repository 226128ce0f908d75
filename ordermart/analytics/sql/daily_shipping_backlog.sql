WITH days_of_lines AS (
    SELECT shop, amount_payable, paid_at::DATE AS began,
           coalesce(shipped_at, closed_at)::DATE AS ended,
           DATE '2024-01-01' + unnest(range(244))::INTEGER AS day
    FROM (${paid_lines})
),
marked AS (SELECT *, began <= day AND coalesce(ended > day, true) AS waiting FROM days_of_lines)
SELECT shop, day, count(*) FILTER (waiting) AS waiting_lines,
       coalesce(sum(amount_payable) FILTER (waiting), 0) AS waiting_amount,
       count(*) FILTER (waiting AND day - began >= 3) AS overdue_lines
FROM marked
GROUP BY ALL
