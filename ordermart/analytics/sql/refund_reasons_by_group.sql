WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY product_group) AS group_lines
    FROM (${grouped_paid_lines})
)
SELECT product_group, refund_reason, count(*) AS refunded_lines, sum(refund_amount) AS refunds,
       count(*) / max(group_lines) AS refund_rate,
       (rank() OVER (PARTITION BY product_group ORDER BY count(*) DESC))::INTEGER AS reason_rank
FROM sized
WHERE refund_amount IS NOT NULL
GROUP BY product_group, refund_reason
