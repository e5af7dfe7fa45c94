WITH quarters AS (
    SELECT date_trunc('quarter', ship_date)::DATE AS quarter_start, carrier_id,
        sum(total_shipments)::BIGINT AS n, sum(ndd_total)::BIGINT AS ndd,
        sum(ndd_on_time_count)::BIGINT AS ndd_met, sum(total_shipping_cost) AS cost,
        sum(on_time_delivered_count) AS met, sum(exception_count) AS exceptions,
        (20000 * ndd_met + ndd) // nullif(2 * ndd, 0) / 100 AS rate
    FROM @ndd_success_rates GROUP BY 1, 2
)
SELECT quarter_start, carrier_id, n AS total_shipments, ndd AS ndd_total,
    ndd_met AS ndd_on_time_count, cost AS total_shipping_cost, rate AS ndd_success_rate_pct,
    (20000 * met + n) // (2 * n) / 100 AS on_time_rate_pct,
    (20000 * exceptions + n) // (2 * n) / 100 AS exception_rate_pct,
    cost::DOUBLE / n AS avg_shipping_cost,
    CASE WHEN rate < 85 THEN 'RED' WHEN rate < 95 THEN 'AMBER' WHEN ndd > 0 THEN 'GREEN'
        ELSE 'NO_NDD' END AS ndd_performance_tier,
    CASE WHEN carrier_id IS NOT NULL AND rate IS NOT NULL THEN (
        SELECT 1 + count(o.carrier_id) FROM quarters o
        WHERE o.quarter_start = q.quarter_start AND o.rate > q.rate
    ) END AS carrier_rank
FROM quarters q
