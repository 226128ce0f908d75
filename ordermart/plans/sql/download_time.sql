CASE WHEN regexp_full_match(source_file[13:20], '[0-9]{8}')
     THEN try_strptime('2024' || source_file[13:20], '%Y%m%d%H%M') END
