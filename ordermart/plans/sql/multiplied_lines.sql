WITH repeated AS (
    SELECT order_id, sub_order_id, affiliate, count(*) AS mart_rows,
           coalesce(sum(amount_payable) - max(amount_payable), 0) AS overstated_amount
    FROM (${build_mart})
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT order_id, sub_order_id, mart_rows,
       (SELECT greatest(count(*), 1) FROM (${cleaned_coupons}) c
        WHERE c.order_id = r.order_id) AS by_coupons,
       (SELECT greatest(count(*), 1) FROM (${cleaned_affiliates}) a
        WHERE a.affiliate IS NOT DISTINCT FROM r.affiliate) AS by_affiliates,
       (SELECT count(*) FROM (${correct_places}) g
        WHERE g.sub_order_id = r.sub_order_id) AS by_places,
       (SELECT count(*) FROM (${classify_products}) p
        WHERE p.sub_order_id = r.sub_order_id) AS by_products,
       overstated_amount
FROM repeated r
