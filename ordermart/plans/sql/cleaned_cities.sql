WITH raw AS (FROM cities)
SELECT province, city, province_abbr,
       CASE WHEN regexp_full_match(COLUMNS('population|latitude|longitude'), ${number_shape})
            THEN try_cast(COLUMNS('population|latitude|longitude') AS DOUBLE) END
FROM (${cleaned_lookup})
