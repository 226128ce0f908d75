WITH claims AS (
    SELECT sub_order_id, claim_completed_at, coalesce(returned_commission, 0) AS returned,
           claim_completed_at = max(claim_completed_at) OVER (PARTITION BY sub_order_id) AS counted
    FROM (${line_claims})
    QUALIFY row_id = max(row_id) OVER (PARTITION BY sub_order_id, claim_completed_at)
)
SELECT sub_order_id, count(*) AS claims,
       min(claim_completed_at) AS first_completed_at, max(claim_completed_at) AS last_completed_at,
       max(returned) FILTER (counted) AS counted_commission,
       sum(returned) FILTER (NOT counted) AS uncounted_commission
FROM claims
GROUP BY sub_order_id
HAVING count(*) > 1
