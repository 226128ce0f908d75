WITH raw AS (FROM order_exports),
fates AS (
    SELECT source_dir, source_file,
           CASE WHEN blank THEN 'blank' WHEN rejected IS NULL THEN 'repeated'
                WHEN rejected THEN 'rejected' WHEN loaded THEN 'loaded' ELSE 'superseded'
           END AS fate
    FROM (SELECT source_dir, source_file, source_seq, concat(*${data_cells}) = '' AS blank
          FROM (${nullified_export}))
    NATURAL LEFT JOIN (
        SELECT source_dir, source_file, source_seq,
               order_id IS NULL OR sub_order_id IS NULL OR (${download_time}) IS NULL AS rejected
        FROM (${cleaned_order_rows}))
    NATURAL LEFT JOIN (
        SELECT source_dir, source_file, source_seq, true AS loaded FROM (${accepted_orders}))
)
SELECT source_dir, source_file, count(*) AS rows_read,
       count(*) FILTER (fate = 'blank') AS blank_rows,
       count(*) FILTER (fate = 'repeated') AS repeated_rows,
       count(*) FILTER (fate = 'rejected') AS rejected_rows,
       count(*) FILTER (fate = 'superseded') AS superseded_rows,
       count(*) FILTER (fate = 'loaded') AS loaded_rows
FROM fates
GROUP BY ALL
