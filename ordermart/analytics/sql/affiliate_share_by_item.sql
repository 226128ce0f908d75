SELECT item_id, count(*) AS lines, coalesce(sum(amount_payable), 0) AS amount,
       count(line_cost) AS promoted_lines,
       coalesce(sum(amount_payable) FILTER (line_cost IS NOT NULL), 0) AS promoted_amount,
       coalesce(sum(line_cost), 0) AS cost,
       CASE WHEN promoted_amount > 0 THEN cost::DOUBLE / promoted_amount::DOUBLE END AS cost_rate
FROM (${costed_lines})
WHERE paid_at IS NOT NULL AND item_id IS NOT NULL
GROUP BY item_id
