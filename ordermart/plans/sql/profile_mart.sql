WITH profiled AS (SELECT * EXCLUDE (row_no) FROM (${build_mart}))
FROM (${column_profile})
