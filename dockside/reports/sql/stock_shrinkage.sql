WITH counts AS (
    SELECT warehouse_id, sku_id, stock_snapshot_date AS day, units_on_order, unit_cost,
        lead(stock_snapshot_date) OVER series AS next_day,
        lead(units_on_hand) OVER series - units_on_hand AS change,
        greatest(units_on_order - lead(units_on_order) OVER series, 0) AS received
    FROM @trusted_stock_records
    WHERE units_on_hand >= 0 AND units_on_order >= 0
        AND warehouse_id || sku_id || stock_snapshot_date IS NOT NULL
    WINDOW series AS (PARTITION BY warehouse_id, sku_id ORDER BY stock_snapshot_date)
), steps AS (
    SELECT c.*, ifnull(sum(units), 0) AS shipped
    FROM counts c LEFT JOIN @daily_demand d
        ON d.warehouse_id = c.warehouse_id AND d.sku_id = c.sku_id
            AND ship_date >= day AND ship_date < next_day
    WHERE next_day IS NOT NULL GROUP BY ALL
), months AS (
    SELECT date_trunc('month', day)::DATE AS month_start, warehouse_id, sku_id,
        count(*) AS counts_compared,
        sum(shipped)::BIGINT AS units_shipped,
        sum(received)::BIGINT AS units_received,
        sum(change + shipped - received)::BIGINT AS net,
        sum(greatest(least(change + shipped, units_on_order) - received, 0))::BIGINT AS possible,
        max(unit_cost) AS cost
    FROM steps GROUP BY ALL
)
SELECT * EXCLUDE (net, possible, cost),
    greatest(least(net, possible), 0) AS undetermined_units,
    net - undetermined_units AS unexplained_units,
    (unexplained_units * cost)::DECIMAL(33, 4) AS unexplained_value
FROM months WHERE net <> 0
