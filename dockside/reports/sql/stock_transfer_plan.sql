WITH positions AS (
    SELECT *, reorder_point - units_available AS need, units_available - 2 * reorder_point AS spare
    FROM @judged_snapshots
    WHERE is_identified AND reorder_point > 0 AND NOT dq_flag_null_units_on_hand
), receivers AS (
    SELECT *, sum(need) OVER (
        PARTITION BY stock_snapshot_date, sku_id ORDER BY revenue_at_risk DESC, warehouse_id
    ) AS through
    FROM positions WHERE alert_tier = 'CRITICAL'
), donors AS (
    SELECT *, sum(spare) OVER (
        PARTITION BY stock_snapshot_date, sku_id ORDER BY spare DESC, warehouse_id
    ) AS through
    FROM positions WHERE spare > 0
)
SELECT stock_snapshot_date, sku_id, d.warehouse_id AS from_warehouse_id,
    r.warehouse_id AS to_warehouse_id,
    (least(r.through, d.through) - greatest(r.through - r.need, d.through - d.spare))::BIGINT
        AS units
FROM receivers r JOIN donors d USING (stock_snapshot_date, sku_id)
WHERE units > 0
