WITH kept AS (
    SELECT *, @shipping_day AS day, max(_ingestion_date) OVER pair AS loaded
    FROM @ordered_scans
    WINDOW pair AS (PARTITION BY shipment_id, order_id)
    QUALIFY precedence = min(precedence) OVER pair
)
SELECT * EXCLUDE (precedence, day, loaded),
    row_number() OVER (PARTITION BY shipment_id ORDER BY precedence)::INTEGER AS _row_num,
    if(loaded >= day - 3, day, day - 1) AS written_on
FROM kept
