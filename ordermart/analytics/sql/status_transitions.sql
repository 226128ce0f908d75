WITH entered AS (
    FROM (${line_versions})
    WHERE status IS NOT NULL
    QUALIFY status IS DISTINCT FROM
            lag(status) OVER (PARTITION BY sub_order_id ORDER BY downloaded_at)
),
steps AS (
    SELECT shop, lag(status) OVER along AS from_status, status AS to_status,
           epoch(downloaded_at - lag(downloaded_at) OVER along) / 3600 AS waited
    FROM entered
    WINDOW along AS (PARTITION BY sub_order_id ORDER BY downloaded_at)
)
SELECT shop, from_status, to_status, count(*) AS moves, avg(waited) AS mean_hours,
       count(*) / sum(count(*)) OVER (PARTITION BY shop, from_status) AS share
FROM steps
WHERE from_status IS NOT NULL
GROUP BY shop, from_status, to_status
