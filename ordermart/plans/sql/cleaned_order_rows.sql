WITH raw AS (FROM order_exports)
SELECT source_dir, source_file, source_seq, nullif(${data_cells}, '获取失败')
FROM (${cleaned_export})
