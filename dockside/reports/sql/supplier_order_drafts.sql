SELECT alert_date, supplier_id, warehouse_id, count(*) AS line_count,
    sum(suggested_reorder_qty)::BIGINT AS total_units, sum(order_cost) AS total_cost,
    sum(revenue_at_risk) AS total_revenue_at_risk, min(priority) AS top_priority,
    list(sku_id ORDER BY priority) AS sku_ids
FROM @po_suggestions WHERE suggested_reorder_qty > 0 GROUP BY ALL
