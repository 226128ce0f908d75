-- Common table expressions that stand in for the three stores as they are after the loads.
grown_orders AS (
    FROM order_store
    UNION ALL BY NAME
    SELECT ${data_cells},
           (SELECT coalesce(max(row_id), 0) FROM order_store)
           + row_number() OVER (ORDER BY source_dir, source_file, source_seq) AS row_id
    FROM (${accepted_orders})
),
grown_settlements AS (
    FROM settlement_store
    UNION ALL BY NAME
    SELECT ${data_cells},
           (SELECT coalesce(max(row_id), 0) FROM settlement_store)
           + row_number() OVER (ORDER BY source_dir, source_file, source_seq) AS row_id
    FROM (${accepted_settlements})
),
grown_refunds AS (
    FROM refund_store
    UNION ALL BY NAME
    SELECT ${data_cells},
           (SELECT coalesce(max(row_id), 0) FROM refund_store)
           + row_number() OVER (ORDER BY source_dir, source_file, source_seq) AS row_id
    FROM (${accepted_refunds})
),
order_store AS (FROM grown_orders),
settlement_store AS (FROM grown_settlements),
refund_store AS (FROM grown_refunds)
