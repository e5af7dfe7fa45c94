WITH members AS (
    SELECT ifnull(folder_date, (SELECT max(folder_date) + 1 FROM shipping_landing)) AS loaded_on,
        [json_extract_string(object, '$.' || name) FOR name IN names] AS f,
        [ifnull(json_type(object, '$.' || name), 'NULL') FOR name IN names] AS t
    FROM (
        SELECT *, ['shipment_id', 'order_id', 'dest_region', 'driver_note', 'scan.hub',
            'units_shipped', 'scan.attempt', 'shipping_cost', 'event_timestamp', 'scan'] AS names
        FROM @parsed_shipping_lines WHERE json_type(object) = 'OBJECT'
    )
)
SELECT f[1] AS shipment_id, f[2] AS order_id,
    try_cast(f[9] || '+00' AS TIMESTAMPTZ) AS event_timestamp,
    try_cast(f[6] AS INTEGER) AS units_shipped, try_cast(f[8] AS DOUBLE) AS shipping_cost,
    f[3] AS dest_region, f[5] AS hub, try_cast(f[7] AS INTEGER) AS attempt, f[4] AS driver_note,
    loaded_on AS _ingestion_date
FROM members
WHERE loaded_on IS NOT NULL
    AND list_has_all(['NULL', 'VARCHAR', 'BIGINT', 'UBIGINT'], t[1:5])
    AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], t[6:7])
    AND [x FOR x IN f[6:7] IF x IS NOT NULL AND try_cast(x AS INTEGER) IS NULL] = []
    AND t[8] IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
    AND try_cast(f[9] AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM f[9]
    AND t[10] IN ('NULL', 'OBJECT')
QUALIFY 1 = row_number() OVER (
    PARTITION BY shipment_id, order_id, event_timestamp
    ORDER BY loaded_on DESC, units_shipped DESC, shipping_cost DESC, dest_region DESC, hub DESC,
        attempt DESC, driver_note DESC
)
