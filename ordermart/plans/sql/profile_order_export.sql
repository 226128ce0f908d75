WITH profiled AS (${export_orders})
SELECT * EXCLUDE (distinct_values) FROM (${column_profile})
