WITH files AS (
    SELECT unnest(['xlsx', '结算明细', '维权', 'coupon', 'taoke_info', 'geo_city', 'city_un',
                   'product']) AS keyword,
           array_to_string(string_split(file_path, '/')[:-2], '/') AS folder,
           string_split(file_path, '/')[-1] AS source_file,
           octet_length(file_bytes) AS size_bytes
    FROM inbox_files
    WHERE NOT regexp_matches(file_path, '(^|/)[_.]')
)
SELECT keyword, coalesce(folder, '') AS source_dir, source_file,
       string_split(folder, '/')[2] AS shop, size_bytes
FROM files
WHERE contains(source_file, keyword) AND contains(source_file, '.csv')
