WITH used AS (
    SELECT 'stock_feed' AS source_table, unnest(['warehouse_id', 'sku_id']) AS column_name,
        upper(trim(unnest([warehouse_id, sku_id]), ' ')) AS orphan_id, _ingestion_date
    FROM stock_feed
    UNION ALL
    SELECT 'shipping_feed', unnest(['warehouse_id', 'sku_id', 'customer_id']),
        upper(trim(unnest([warehouse_id, sku_id, customer_id]), ' ')), _ingestion_date
    FROM shipping_feed
), listed (column_name, orphan_id) AS (
    SELECT 'warehouse_id', warehouse_id FROM warehouse_master
    UNION ALL SELECT 'sku_id', sku_id FROM product_master
    UNION ALL SELECT 'customer_id', customer_id FROM customer_accounts
)
SELECT source_table, column_name, orphan_id, count(*) AS row_count,
    min(_ingestion_date) AS first_seen, max(_ingestion_date) AS last_seen
FROM used ANTI JOIN listed USING (column_name, orphan_id)
WHERE orphan_id IS NOT NULL GROUP BY ALL
