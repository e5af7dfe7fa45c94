WITH flags AS (
    UNPIVOT (
        SELECT 'silver_stock' AS model, _ingestion_date, warehouse_id, COLUMNS('^dq_flag_')
        FROM @silver_stock
        UNION ALL BY NAME
        SELECT 'silver_shipping' AS model, _ingestion_date, warehouse_id, COLUMNS('^dq_flag_')
        FROM @silver_shipping
    ) ON COLUMNS('^dq_flag_') INTO NAME flag_name VALUE is_flagged
)
SELECT model, _ingestion_date, warehouse_id, flag_name, count(*) AS total_rows,
    count(*) FILTER (is_flagged) AS flagged_rows,
    (20000 * flagged_rows + total_rows) // (2 * total_rows) / 100 AS flagged_pct
FROM flags GROUP BY 1, 2, 3, 4
