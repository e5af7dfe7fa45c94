WITH carriers AS (
    SELECT date_trunc('week', ship_date)::DATE AS week_start, region, carrier_id,
        sum(total_shipments) AS n, sum(ndd_total) AS ndd, sum(ndd_on_time_count) AS ndd_met,
        sum(on_time_delivered_count) AS met, sum(exception_count) AS exceptions,
        (20000 * ndd_met + ndd) // nullif(2 * ndd, 0) AS rate
    FROM @ndd_success_rates GROUP BY 1, 2, 3
)
SELECT week_start, region, sum(n)::BIGINT AS total_shipments, sum(ndd)::BIGINT AS ndd_total,
    (20000 * sum(ndd_met) + ndd_total) // nullif(2 * ndd_total, 0) / 100 AS ndd_success_rate_pct,
    (20000 * sum(met) + sum(n)) // (2 * sum(n)) / 100 AS on_time_rate_pct,
    (20000 * sum(exceptions) + sum(n)) // (2 * sum(n)) / 100 AS exception_rate_pct,
    CASE WHEN ndd_success_rate_pct < 85 THEN 'RED' WHEN ndd_success_rate_pct < 95 THEN 'AMBER'
        WHEN ndd_total > 0 THEN 'GREEN' ELSE 'NO_NDD' END AS ndd_performance_tier,
    first(carrier_id ORDER BY rate, ndd DESC, carrier_id)
        FILTER (carrier_id IS NOT NULL AND ndd > 0) AS worst_carrier_id
FROM carriers GROUP BY 1, 2
