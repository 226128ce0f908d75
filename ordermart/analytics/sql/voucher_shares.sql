WITH vouchers AS (
    SELECT order_id, max(voucher_amount) AS voucher_amount FROM (${cleaned_coupons}) GROUP BY ALL
),
weighted AS (
    SELECT order_id, sub_order_id, amount_payable, voucher_amount,
           (100 * voucher_amount)::HUGEINT AS cents,
           if(max(amount_payable) OVER (PARTITION BY order_id) > 0,
              100 * greatest(amount_payable, 0), 1)::HUGEINT AS weight
    FROM (${current_order_lines}) JOIN vouchers USING (order_id)
    WHERE voucher_amount IS NOT NULL
),
running AS (
    SELECT *, cents * sum(weight) OVER (PARTITION BY order_id ORDER BY sub_order_id)
              // sum(weight) OVER (PARTITION BY order_id) AS so_far
    FROM weighted
)
SELECT order_id, sub_order_id, amount_payable, voucher_amount,
       ((so_far - lag(so_far, 1, 0) OVER (PARTITION BY order_id ORDER BY sub_order_id))::BIGINT
        * 0.01)::DECIMAL(19, 2) AS voucher_share
FROM running
