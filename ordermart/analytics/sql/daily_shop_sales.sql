SELECT shop, paid_at::DATE AS day, count(DISTINCT order_id) AS orders, count(*) AS lines,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount_payable), 0) AS amount,
       coalesce(sum(refund_amount), 0) AS refunds, coalesce(sum(line_cost), 0) AS affiliate_cost,
       amount - refunds - affiliate_cost AS net_revenue
FROM (${costed_lines})
WHERE paid_at IS NOT NULL
GROUP BY shop, paid_at::DATE
