-- The cleaned rows of the export called raw.
SELECT source_dir, source_file, min(source_seq) AS source_seq, ${data_cells}
FROM (${nullified_export})
WHERE concat(*${data_cells}) <> ''
GROUP BY ALL
