WITH distinct_events AS (
    SELECT DISTINCT affiliate, sub_order_id, created_at
    FROM (${line_settlements})
    WHERE created_at IS NOT NULL
),
marked AS (
    SELECT *, created_at - INTERVAL 30 MINUTE
              > lag(created_at) OVER (PARTITION BY affiliate ORDER BY created_at) AS opens
    FROM distinct_events
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY affiliate ORDER BY created_at) AS number
    FROM marked
)
SELECT affiliate, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) AS events, count(*) >= 5 AS is_burst
FROM numbered
GROUP BY affiliate, number
