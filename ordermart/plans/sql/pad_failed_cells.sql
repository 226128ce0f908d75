-- Cleaned cells are never empty, so empty text can stand in for null while values are carried down.
WITH raw AS (FROM order_exports)
SELECT source_dir, source_file, source_seq,
       nullif(last_value(nullif(coalesce(${data_cells}, ''), '获取失败') IGNORE NULLS)
              OVER (PARTITION BY source_dir, source_file ORDER BY source_seq), '')
FROM (${cleaned_export})
