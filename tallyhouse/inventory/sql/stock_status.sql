-- The label and the value of each categorised product's stock.
SELECT product_id, sku, product_name, category, stock_qty, reorder_level, max_stock,
       CASE WHEN stock_qty = 0 THEN 'OUT OF STOCK'
            WHEN stock_qty <= reorder_level THEN 'LOW STOCK'
            WHEN stock_qty >= 0.9 * max_stock THEN 'OVERSTOCKED'
            ELSE 'NORMAL' END AS stock_status,
       (stock_qty::BIGINT * cost_price)::DECIMAL(38, 2) AS inventory_value
FROM products
WHERE category_id IS NOT NULL
