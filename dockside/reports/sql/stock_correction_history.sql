WITH loads AS (
    SELECT *, to_json([units_on_hand, units_reserved, units_on_order]) AS quantities
    FROM @keyed_stock_records WHERE warehouse_id || sku_id || stock_snapshot_date IS NOT NULL
    QUALIFY precedence
        = min(precedence) OVER (
            PARTITION BY warehouse_id, sku_id, stock_snapshot_date, _ingested_at
        )
), changes AS (
    FROM loads QUALIFY quantities IS DISTINCT FROM lag(quantities)
        OVER (PARTITION BY warehouse_id, sku_id, stock_snapshot_date ORDER BY _ingested_at)
)
SELECT warehouse_id, sku_id, stock_snapshot_date, row_number() OVER versions AS version_no,
    units_on_hand, units_reserved, units_on_order, _ingested_at AS known_from,
    lead(_ingested_at) OVER versions AS known_until
FROM changes
WINDOW versions AS (PARTITION BY warehouse_id, sku_id, stock_snapshot_date ORDER BY _ingested_at)
