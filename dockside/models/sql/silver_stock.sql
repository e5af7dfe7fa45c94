WITH filled AS (
    SELECT * REPLACE (
            ifnull(units_on_hand, 0) AS units_on_hand, ifnull(units_reserved, 0) AS units_reserved,
            ifnull(units_on_order, 0) AS units_on_order, ifnull(reorder_point, 0) AS reorder_point,
            ifnull(reorder_quantity, 0) AS reorder_quantity,
            ifnull(unit_cost, 0)::DECIMAL(12, 4) AS unit_cost,
            ifnull(unit_price, 0)::DECIMAL(12, 4) AS unit_price
        ),
        units_on_hand IS NULL AS uncounted
    FROM @trusted_stock_records
)
SELECT warehouse_id, sku_id, stock_snapshot_date, trim(product_name, ' ') AS product_name,
    ifnull(upper(trim(category, ' ')), 'UNCATEGORIZED') AS category,
    upper(trim(supplier_id, ' ')) AS supplier_id,
    ifnull(upper(trim(warehouse_zone, ' ')), 'UNKNOWN') AS warehouse_zone,
    units_on_hand, units_reserved, units_on_order, reorder_point, reorder_quantity,
    unit_cost, unit_price,
    greatest(units_on_hand - units_reserved, 0) AS units_available,
    (units_on_hand * unit_cost)::DECIMAL(33, 4) AS total_inventory_value,
    last_counted_at, _ingestion_date, _ingested_at, _source_name, _run_id,
    uncounted AS dq_flag_null_units_on_hand,
    unit_cost = 0 AS dq_flag_missing_cost,
    reorder_point = 0 AS dq_flag_missing_reorder_point
FROM filled
