-- The rows called cells, with times and counts typed and malformed amounts as null text.
SELECT COLUMNS(lambda c: NOT regexp_full_match(c, ${amount_names})
                         AND NOT regexp_full_match(c, '.*_at|.*quantity|instalments|source_seq')),
       CASE WHEN regexp_full_match(COLUMNS('_at$'), ${time_shape})
            THEN try_cast(replace(trim(COLUMNS('_at$'), ' ' || chr(9)), '/', '-') AS TIMESTAMP) END,
       CASE WHEN regexp_full_match(COLUMNS('quantity|instalments|source_seq')::VARCHAR,
                                   '[ \t]*[+-]?[0-9]{1,18}[ \t]*')
            THEN try_cast(COLUMNS('quantity|instalments|source_seq') AS BIGINT) END,
       CASE WHEN regexp_full_match(COLUMNS(${amount_names}), ${number_shape})
            THEN trim(COLUMNS(${amount_names}), ' ' || chr(9)) END
FROM cells
