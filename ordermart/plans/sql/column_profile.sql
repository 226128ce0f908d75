-- Type and counts of each column of the rows called profiled.
WITH types AS (
    UNPIVOT (SELECT typeof(any_value(COLUMNS(*))) FROM profiled)
    ON COLUMNS(*) INTO NAME column_name VALUE type_name
),
filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM profiled)
    ON COLUMNS(*) INTO NAME column_name VALUE non_null
),
different AS (
    UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM profiled)
    ON COLUMNS(*) INTO NAME column_name VALUE distinct_values
)
SELECT column_name,
       CASE type_name WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(type_name) END AS data_type,
       (SELECT count(*) FROM profiled) AS row_count, non_null, distinct_values
FROM types JOIN filled USING (column_name) JOIN different USING (column_name)
