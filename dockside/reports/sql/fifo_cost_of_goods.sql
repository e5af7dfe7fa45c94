-- Serves each position's lines one at a time, and then pairs them with the lots that they overlap.
WITH RECURSIVE openings AS (
    SELECT warehouse_id, sku_id, stock_snapshot_date AS day, NULL::BIGINT AS po_id,
        greatest(units_on_hand, 0) AS size, unit_cost
    FROM @silver_stock WHERE stock_snapshot_date IS NOT NULL AND NOT dq_flag_null_units_on_hand
    QUALIFY day = min(day) OVER (PARTITION BY warehouse_id, sku_id)
), lots AS (
    SELECT *, sum(size) OVER (PARTITION BY warehouse_id, sku_id ORDER BY day, po_id) AS reach
    FROM (
        FROM openings
        UNION ALL
        SELECT warehouse_id, sku_id, receipt_date, o.po_id, units_received, o.unit_cost
        FROM @cleaned_orders o LEFT JOIN openings USING (warehouse_id, sku_id)
        WHERE units_received > 0 AND receipt_date > ifnull(day, '-infinity')
    )
), lines AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY warehouse_id, sku_id ORDER BY ship_date, shipment_id, order_id
    ) AS turn, (
        SELECT ifnull(sum(size), 0)::BIGINT FROM lots
        WHERE lots.warehouse_id = l.warehouse_id AND lots.sku_id = l.sku_id AND day <= ship_date
    ) AS supply
    FROM @shipment_order_lines l
    WHERE units_shipped > 0 AND warehouse_id || sku_id || ship_date IS NOT NULL
), served (warehouse_id, sku_id, turn, used_before, used) AS (
    SELECT warehouse_id, sku_id, 0::BIGINT, 0::BIGINT, 0::BIGINT FROM lines WHERE turn = 1
    UNION ALL
    SELECT l.warehouse_id, l.sku_id, l.turn, used, least(used + units_shipped, supply)
    FROM served s JOIN lines l
        ON l.warehouse_id = s.warehouse_id AND l.sku_id = s.sku_id AND l.turn = s.turn + 1
), shares AS (
    SELECT warehouse_id, sku_id, turn, if(po_id IS NULL, 'OPENING', 'RECEIPT') AS source, po_id,
        (least(used, reach) - greatest(used_before, reach - size))::BIGINT AS units, unit_cost
    FROM served JOIN lots USING (warehouse_id, sku_id)
    UNION ALL
    SELECT warehouse_id, sku_id, turn, 'UNCOVERED', NULL, units_shipped - (used - used_before), NULL
    FROM served JOIN lines USING (warehouse_id, sku_id, turn)
)
SELECT shipment_id, order_id, source, po_id, warehouse_id, sku_id, ship_date, units,
    (units * unit_cost)::DECIMAL(33, 4) AS cost
FROM shares JOIN lines USING (warehouse_id, sku_id, turn) WHERE units > 0
