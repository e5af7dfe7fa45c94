WITH RECURSIVE walks AS (
    SELECT sku_id, sku_id AS reached, [sku_id] AS path FROM product_master
    UNION ALL
    SELECT walks.sku_id, replaced_by, list_append(path, replaced_by)
    FROM walks JOIN product_master p ON p.sku_id = reached
    WHERE NOT list_contains(path, replaced_by)
), ends AS (
    SELECT sku_id, reached AS final_sku_id, len(path) - 1 AS hops FROM walks
    WHERE reached NOT IN (SELECT sku_id FROM product_master WHERE replaced_by IS NOT NULL)
), stock AS (
    SELECT sku_id, arg_max(units_available, stock_snapshot_date) AS units
    FROM @judged_snapshots WHERE is_identified GROUP BY warehouse_id, sku_id
)
SELECT sku_id, final_sku_id, hops, hops IS NULL AS is_looped,
    ifnull(sum(units), 0)::BIGINT AS units_available,
    if(hops IS NULL, NULL, sum(ifnull(sum(units), 0)) OVER (PARTITION BY final_sku_id))::BIGINT
        AS family_units_available
FROM product_master LEFT JOIN ends USING (sku_id) LEFT JOIN stock USING (sku_id) GROUP BY 1, 2, 3
