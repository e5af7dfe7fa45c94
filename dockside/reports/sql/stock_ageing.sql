-- Works back from the last count: the newest deliveries are the ones still on hand.
WITH counts AS (
    SELECT warehouse_id, sku_id, stock_snapshot_date, @stock_day - stock_snapshot_date AS age,
        lag(units_on_hand, 1, 0) OVER (own ORDER BY stock_snapshot_date) AS count_before,
        greatest(units_on_hand - count_before, 0) AS received,
        arg_max(units_on_hand, stock_snapshot_date) OVER own AS last_count
    FROM @judged_snapshots
    WHERE is_identified AND NOT dq_flag_null_units_on_hand AND units_on_hand >= 0
        AND stock_snapshot_date <= @stock_day
    WINDOW own AS (PARTITION BY warehouse_id, sku_id)
), deliveries AS (
    SELECT *,
        sum(received) OVER (PARTITION BY warehouse_id, sku_id ORDER BY age) - received AS newer,
        least(received, last_count - newer) AS units
    FROM counts
)
SELECT warehouse_id, sku_id, any_value(last_count) AS units_on_hand,
    min(stock_snapshot_date) AS oldest_received_on,
    sum(units * age) / sum(units) AS avg_age_days,
    sum(if(age <= 30, units, 0))::BIGINT AS units_0_to_30_days,
    sum(if(age BETWEEN 31 AND 60, units, 0))::BIGINT AS units_31_to_60_days,
    sum(if(age BETWEEN 61 AND 90, units, 0))::BIGINT AS units_61_to_90_days,
    sum(if(age > 90, units, 0))::BIGINT AS units_over_90_days
FROM deliveries WHERE units > 0 GROUP BY ALL
