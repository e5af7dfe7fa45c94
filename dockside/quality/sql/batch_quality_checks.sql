WITH calendar AS (
    SELECT feed, unnest(
        generate_series(min(_ingestion_date), max(_ingestion_date), INTERVAL 1 DAY)
    )::DATE AS batch_date
    FROM @loads GROUP BY feed
)
SELECT feed, batch_date, column_name, ifnull(total_rows, 0) AS total_rows, null_count,
    null_count / total_rows AS null_rate,
    CASE WHEN column_name IS NULL THEN 'ZERO_ROWS'
        WHEN 20 * null_count > total_rows THEN 'HIGH_NULL_RATE' ELSE 'OK' END AS status
FROM calendar LEFT JOIN @batch_null_counts USING (feed, batch_date)
