WITH prices AS (FROM @judged_snapshots WHERE is_identified AND unit_price > 0), products AS (
    SELECT d.sku_id, sum(units)::BIGINT AS units_shipped,
        sum(units * ifnull(unit_price, 0)) AS revenue
    FROM @daily_demand d
    ASOF LEFT JOIN prices p ON p.warehouse_id = d.warehouse_id AND p.sku_id = d.sku_id
        AND ship_date >= stock_snapshot_date
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(revenue) OVER best AS cumulative_revenue,
        sum(revenue) OVER () AS total
    FROM products WINDOW best AS (ORDER BY revenue DESC, sku_id)
)
SELECT * EXCLUDE (total), CASE WHEN 100 * (cumulative_revenue - revenue) < 80 * total THEN 'A'
    WHEN 100 * (cumulative_revenue - revenue) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
