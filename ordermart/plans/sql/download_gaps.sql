WITH downloads AS (
    SELECT shop, downloaded_at FROM order_store
    UNION
    SELECT string_split(source_dir, '/')[2], ${download_time} FROM order_exports
),
pauses AS (
    SELECT shop, downloaded_at AS gap_start,
           lead(downloaded_at) OVER (PARTITION BY shop ORDER BY downloaded_at) AS gap_end
    FROM downloads
    WHERE shop IS NOT NULL AND downloaded_at IS NOT NULL
)
SELECT *, date_sub('minute', gap_start, gap_end) AS gap_minutes
FROM pauses
WHERE gap_end > gap_start + INTERVAL 72 HOUR
