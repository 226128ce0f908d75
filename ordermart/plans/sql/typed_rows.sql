-- The rows called cells, typed for a store, with their shop.
SELECT string_split(source_dir, '/')[2] AS shop,
       COLUMNS(lambda c: NOT regexp_full_match(c, ${amount_names})),
       try_cast(COLUMNS(${amount_names}) AS DECIMAL(19, 2))
FROM (${typed_except_amounts})
