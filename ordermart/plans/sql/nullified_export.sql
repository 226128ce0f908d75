-- The rows of the export called raw, with missing tokens as null.
SELECT source_dir, source_file, source_seq,
       CASE WHEN ${data_cells} NOT IN (${missing_tokens}) THEN ${data_cells} END
FROM raw
