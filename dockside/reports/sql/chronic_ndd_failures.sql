WITH weeks AS (
    SELECT warehouse_id, carrier_id, date_trunc('week', ship_date)::DATE AS monday,
        sum(ndd_total) AS n, sum(ndd_on_time_count) AS met
    FROM @ndd_success_rates WHERE ndd_total > 0 AND warehouse_id || carrier_id IS NOT NULL
    GROUP BY 1, 2, 3 HAVING (20000 * met + n) // (2 * n) < 8500
), starts AS (
    SELECT *, monday - 7 IS DISTINCT FROM lag(monday)
        OVER (PARTITION BY warehouse_id, carrier_id ORDER BY monday) AS is_start
    FROM weeks
), streaks AS (
    SELECT *, max(monday) FILTER (is_start)
        OVER (PARTITION BY warehouse_id, carrier_id ORDER BY monday) AS first_week
    FROM starts
)
SELECT warehouse_id, carrier_id, first_week, max(monday) AS last_week, count(*) AS week_count,
    sum(n)::BIGINT AS ndd_total, sum(met)::BIGINT AS ndd_on_time_count,
    (20000 * sum(met) + sum(n)) // (2 * sum(n)) / 100 AS ndd_success_rate_pct
FROM streaks GROUP BY 1, 2, 3 HAVING week_count >= 3
