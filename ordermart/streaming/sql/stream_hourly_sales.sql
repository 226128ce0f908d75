SELECT shop, date_trunc('hour', paid_at) AS hour_start, count(*) AS lines,
       coalesce(sum(amount_payable), 0) AS amount, coalesce(sum(refund_amount), 0) AS refunds
FROM (${paid_lines})
GROUP BY ALL
