WITH distinct_loads AS (SELECT DISTINCT * FROM @loads), runs AS (
    SELECT source_table, unnest(
        generate_series(min(_ingestion_date), max(_ingestion_date) + 1, INTERVAL 1 DAY)
    ) + INTERVAL 150 MINUTE AS moment
    FROM distinct_loads GROUP BY source_table
)
SELECT runs.source_table, moment::DATE AS check_date, max(_ingested_at) AS last_loaded_at,
    (epoch_us(moment) - epoch_us(last_loaded_at)) / 3600e6 AS age_hours,
    CASE WHEN age_hours IS NULL OR age_hours > 26 THEN 'ERROR' WHEN age_hours > 14 THEN 'WARN'
        ELSE 'PASS' END AS status
FROM runs LEFT JOIN distinct_loads l
    ON l.source_table = runs.source_table AND epoch_us(_ingested_at) <= epoch_us(moment)
GROUP BY runs.source_table, moment
