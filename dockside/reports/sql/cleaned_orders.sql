SELECT * REPLACE (
    upper(trim(warehouse_id, ' ')) AS warehouse_id, upper(trim(sku_id, ' ')) AS sku_id
)
FROM purchase_orders
