WITH raw AS (FROM refund_exports), cells AS (${cleaned_export})
SELECT * EXCLUDE (item_title, claim_created_at)
FROM (${typed_rows})
WHERE claim_completed_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sub_order_id
    ORDER BY order_id DESC NULLS FIRST, claim_completed_at DESC,
             source_dir DESC, source_file DESC, source_seq DESC
) = 1
