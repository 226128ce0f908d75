SELECT affiliate, leader, net_deal_amount
FROM (${net_commissions})
WHERE sub_order_id IN (SELECT sub_order_id FROM order_store)
QUALIFY row_number() OVER (
    PARTITION BY affiliate ORDER BY leader DESC NULLS FIRST, net_deal_amount DESC
) = 1
