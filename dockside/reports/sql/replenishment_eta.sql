-- An order is open since the first snapshot after the last one with nothing on order.
WITH waiting AS (
    SELECT *, max(stock_snapshot_date) FILTER (units_on_order = 0) OVER own AS last_without_order,
        max(stock_snapshot_date) OVER own AS last_seen_on
    FROM @trusted_stock_records
    WHERE warehouse_id || sku_id || stock_snapshot_date IS NOT NULL AND units_on_order >= 0
    WINDOW own AS (PARTITION BY warehouse_id, sku_id)
    QUALIFY (stock_snapshot_date > last_without_order) IS NOT FALSE
), orders AS (
    SELECT warehouse_id, sku_id, upper(trim(supplier_id, ' ')) AS supplier_id, last_seen_on,
        if(last_without_order IS NULL, NULL, stock_snapshot_date) AS ordered_on, @stock_day AS today
    FROM waiting
    QUALIFY stock_snapshot_date = min(stock_snapshot_date) OVER (PARTITION BY warehouse_id, sku_id)
), waits AS (
    SELECT *, today - last_seen_on > 7 AS has_left,
        if(has_left, NULL, ordered_on + ceil(median_lead_days)::INTEGER) AS due_on,
        if(due_on <= today, today + 1, due_on) - stock_snapshot_date AS days,
        (units_shipped_28d * days + 27) // 28 - units_available AS shortfall
    FROM orders
    LEFT JOIN @days_of_cover USING (warehouse_id, sku_id)
    LEFT JOIN @supplier_lead_times USING (supplier_id)
)
SELECT warehouse_id, sku_id, supplier_id, ordered_on, last_seen_on, units_available, days_of_cover,
    CASE WHEN has_left THEN 'LEFT_FEED' WHEN ordered_on IS NULL THEN 'START_UNKNOWN'
        WHEN due_on IS NULL THEN 'NO_LEAD_TIME' WHEN due_on > today THEN 'DUE' ELSE 'OVERDUE'
    END AS status,
    due_on, if(shortfall < 0, 0, shortfall) AS units_short
FROM waits
