-- Each load date's stock records, reduced to one per key as written.
SELECT * FROM stock_feed
QUALIFY 1 = row_number() OVER (
    PARTITION BY _ingestion_date, warehouse_id, sku_id, stock_snapshot_date
    ORDER BY last_counted_at DESC, product_name DESC, category DESC, supplier_id DESC,
        units_on_hand DESC, units_reserved DESC, units_on_order DESC, reorder_point DESC,
        reorder_quantity DESC, unit_cost DESC, unit_price DESC, warehouse_zone DESC,
        _ingested_at DESC, _source_name DESC, _run_id DESC
)
