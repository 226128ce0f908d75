WITH raw AS (FROM affiliates)
FROM (${cleaned_lookup})
