-- The cleaned rows of the lookup called raw.
SELECT DISTINCT *
FROM (SELECT CASE WHEN COLUMNS(*) NOT IN (${missing_tokens}) THEN COLUMNS(*) END FROM raw)
WHERE concat(*COLUMNS(*)) <> ''
