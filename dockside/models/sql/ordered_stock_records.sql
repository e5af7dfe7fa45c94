-- Raw stock records; of two for one key, the one with the lower precedence is trusted.
SELECT *, row_number() OVER (
    ORDER BY _ingested_at DESC, last_counted_at DESC, warehouse_id DESC, sku_id DESC,
        product_name DESC, category DESC, supplier_id DESC, units_on_hand DESC,
        units_reserved DESC, units_on_order DESC, reorder_point DESC, reorder_quantity DESC,
        unit_cost DESC, unit_price DESC, warehouse_zone DESC, _ingestion_date DESC,
        _source_name DESC, _run_id DESC
) AS precedence
FROM stock_feed
