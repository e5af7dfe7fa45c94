WITH rates AS (FROM @ndd_success_rates WHERE ndd_total > 0), sums AS (
    SELECT d.warehouse_id, d.carrier_id, d.ship_date,
        sum(ndd_total) FILTER (d.ship_date - r.ship_date < 7) AS n7,
        sum(ndd_on_time_count) FILTER (d.ship_date - r.ship_date < 7) AS met7,
        sum(ndd_total) AS n28, sum(ndd_on_time_count) AS met28
    FROM (SELECT DISTINCT warehouse_id, carrier_id, ship_date FROM rates) d
    JOIN rates r ON r.warehouse_id IS NOT DISTINCT FROM d.warehouse_id
        AND r.carrier_id IS NOT DISTINCT FROM d.carrier_id
        AND d.ship_date - r.ship_date BETWEEN 0 AND 27
    GROUP BY 1, 2, 3
)
SELECT warehouse_id, carrier_id, ship_date,
    n7::BIGINT AS ndd_total_7d, (20000 * met7 + n7) // (2 * n7) / 100 AS ndd_rate_7d_pct,
    n28::BIGINT AS ndd_total_28d, (20000 * met28 + n28) // (2 * n28) / 100 AS ndd_rate_28d_pct
FROM sums
