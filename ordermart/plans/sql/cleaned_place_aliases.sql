WITH raw AS (FROM place_aliases)
SELECT alias_key, mapped_province, mapped_city FROM (${cleaned_lookup})
