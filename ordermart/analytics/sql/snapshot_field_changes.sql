WITH texts AS (
    SELECT sub_order_id, downloaded_at,
           COLUMNS(* EXCLUDE (row_id, sub_order_id, downloaded_at))::VARCHAR
    FROM (${line_versions})
),
compared AS (
    SELECT *, lag(cell) OVER along AS earlier,
           lag(downloaded_at) OVER along AS previous_downloaded_at
    FROM texts UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (sub_order_id, downloaded_at)))
    )
    WINDOW along AS (PARTITION BY sub_order_id, column_name ORDER BY downloaded_at)
)
SELECT sub_order_id, downloaded_at, column_name, previous_downloaded_at,
       CASE WHEN earlier IS NULL THEN 'filled' WHEN cell IS NULL THEN 'cleared'
            ELSE 'altered' END AS change
FROM compared
WHERE previous_downloaded_at IS NOT NULL AND cell IS DISTINCT FROM earlier
