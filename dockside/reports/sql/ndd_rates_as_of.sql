WITH loaded AS (
    FROM shipping_feed WHERE _ingestion_date <= @shipping_day - 7
), earlier AS (WITH shipping_feed AS (FROM loaded) FROM @carrier_days)
SELECT ifnull(e.ship_date, n.ship_date) AS ship_date,
    ifnull(e.carrier_id, n.carrier_id) AS carrier_id,
    ifnull(e.total, 0) AS ndd_total_then, e.rate AS ndd_rate_then_pct,
    ifnull(e.tier, 'NO_NDD') AS tier_then,
    ifnull(n.total, 0) AS ndd_total_now, n.rate AS ndd_rate_now_pct,
    ifnull(n.tier, 'NO_NDD') AS tier_now
FROM earlier e
FULL JOIN @carrier_days n
    ON e.ship_date = n.ship_date AND e.carrier_id IS NOT DISTINCT FROM n.carrier_id
WHERE ifnull(e.ship_date, n.ship_date) <= @shipping_day - 7
