SELECT 'order_exports' AS dataset, *
FROM (WITH cells AS (${cleaned_order_rows}) FROM (${faulty_cells}))
UNION ALL
SELECT 'settlement_exports', *
FROM (WITH raw AS (FROM settlement_exports), cells AS (${cleaned_export}) FROM (${faulty_cells}))
UNION ALL
SELECT 'refund_exports', *
FROM (WITH raw AS (FROM refund_exports), cells AS (${cleaned_export}) FROM (${faulty_cells}))
