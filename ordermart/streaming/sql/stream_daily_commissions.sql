WITH distinct_events AS (
    SELECT DISTINCT replace(sub_order_id, chr(9), ''), affiliate, settled_at, deal_amount, commission
    FROM settlement_store
)
SELECT affiliate, settled_at::DATE AS day, count(*) AS events,
       coalesce(sum(deal_amount), 0) AS deal_amount, coalesce(sum(commission), 0) AS commission
FROM distinct_events
GROUP BY ALL
