-- z is the standard normal quantile for 95%.
WITH offers AS (
    SELECT warehouse_id, region, carrier_id, sum(ndd_total)::BIGINT AS n,
        sum(ndd_on_time_count)::BIGINT AS on_time, on_time / n AS p,
        1.6448536269514715::DOUBLE AS z,
        if(p = 0, 0, p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + pow(z / (2 * n), 2)))
            / (1 + z * z / n) AS assured
    FROM @ndd_success_rates
    WHERE ndd_total > 0 AND warehouse_id || region || carrier_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT warehouse_id, region, sum(n)::BIGINT AS ndd_total,
    (20000 * sum(on_time) + sum(n)) // (2 * sum(n)) / 100 AS ndd_success_rate_pct,
    first(carrier_id ORDER BY n DESC, carrier_id) AS main_carrier_id,
    first(carrier_id ORDER BY assured DESC, carrier_id) AS best_carrier_id,
    max(assured) AS assured_rate,
    greatest(floor(assured_rate * sum(n)) - sum(on_time), 0)::BIGINT AS avoidable_misses
FROM offers GROUP BY 1, 2
