-- The faulty cells of the cleaned rows called cells.
WITH written AS (UNPIVOT cells ON ${data_cells} INTO NAME column_name VALUE cell),
numbers AS (SELECT source_dir, source_file, source_seq, ${data_cells}::VARCHAR
            FROM (${typed_except_amounts})),
money AS (SELECT source_dir, source_file, source_seq, ${data_cells}::VARCHAR FROM (${typed_rows})),
judged AS (
    SELECT *, CASE WHEN column_name IN ('total_units', 'cod_fee', 'card_amount') THEN 'number'
                   WHEN regexp_full_match(column_name, ${amount_names}) THEN 'money'
                   WHEN regexp_full_match(column_name, '.*quantity|instalments') THEN 'count'
                   WHEN ends_with(column_name, '_at') THEN 'time'
                   ELSE 'too_long' END AS problem
    FROM written
    NATURAL LEFT JOIN (UNPIVOT numbers ON ${data_cells} INTO NAME column_name VALUE as_number)
    NATURAL LEFT JOIN (UNPIVOT money ON ${data_cells} INTO NAME column_name VALUE as_stored)
)
SELECT source_dir, source_file, source_seq, column_name, problem, cell
FROM judged
WHERE CASE problem WHEN 'too_long' THEN length(cell) > 512 WHEN 'number' THEN as_number IS NULL
           ELSE as_stored IS NULL END
