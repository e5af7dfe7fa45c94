WITH cells AS (
    SELECT 'purchase_orders' AS table_name, to_json(t) AS whole FROM purchase_orders t
    UNION ALL SELECT 'product_master', to_json(t) FROM product_master t
    UNION ALL SELECT 'customer_accounts', to_json(t) FROM customer_accounts t
    UNION ALL SELECT 'disputes', to_json(t) FROM disputes t
), counts AS (
    SELECT table_name, column_name, count(*) AS n,
        count(*) FILTER (json_type(whole, column_name) = 'NULL') AS null_count
    FROM (SELECT *, unnest(json_keys(whole)) AS column_name FROM cells)
    WHERE column_name IN ('warehouse_id', 'sku_id', 'supplier_id', 'customer_id', 'promised_date',
        'unit_weight_kg', 'is_key_account')
    GROUP BY ALL
)
SELECT table_name, column_name, ifnull(n, 0) AS total_rows, null_count, null_count / n AS null_rate,
    CASE WHEN n IS NULL THEN 'ZERO_ROWS' WHEN 20 * null_count > n THEN 'HIGH_NULL_RATE' ELSE 'OK' END
        AS status
FROM (VALUES ('purchase_orders'), ('product_master'), ('customer_accounts'), ('disputes'))
    AS tables (table_name)
LEFT JOIN counts USING (table_name)
