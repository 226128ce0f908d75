WITH raw AS (FROM settlement_exports), cells AS (${cleaned_export})
SELECT * EXCLUDE (item_title, commission_rate, service_fee_rate)
FROM (${typed_rows})
WHERE affiliate IS NOT NULL AND settled_at IS NOT NULL
