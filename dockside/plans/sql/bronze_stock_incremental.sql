WITH numbered AS (
    SELECT *, @stock_day AS day,
        max(_ingestion_date) OVER (PARTITION BY warehouse_id, sku_id, stock_snapshot_date) AS loaded
    FROM @bronze_stock
)
SELECT * EXCLUDE (_row_num, day, loaded), if(loaded >= day - 3, day, day - 1) AS written_on
FROM numbered WHERE _row_num = 1
