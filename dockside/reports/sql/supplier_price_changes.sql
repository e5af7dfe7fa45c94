WITH monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, supplier_id, sku_id,
        sum(units_ordered) AS units, sum(units_ordered * unit_cost) AS paid
    FROM @standing_orders WHERE order_date IS NOT NULL AND unit_cost > 0 GROUP BY ALL
)
SELECT later.month_start, later.supplier_id, sum(later.paid)::DECIMAL(38, 4) AS spend,
    count(former.paid) AS products_compared,
    (sum(later.paid) FILTER (former.paid IS NOT NULL))::DECIMAL(38, 4) AS comparable_spend,
    sum(later.units * (former.paid::DOUBLE / former.units)) AS spend_at_former_prices,
    comparable_spend::DOUBLE / spend_at_former_prices AS price_index
FROM monthly later ASOF LEFT JOIN monthly former
    ON later.supplier_id = former.supplier_id AND later.sku_id = former.sku_id
        AND later.month_start > former.month_start
GROUP BY 1, 2
