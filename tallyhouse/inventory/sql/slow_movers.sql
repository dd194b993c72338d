-- Products that differ from that of every line since 2025-04-02. A null product differs from none.
WITH recent AS (
    SELECT product_id
    FROM order_items
    JOIN sales_orders USING (order_id)
    WHERE order_date >= TIMESTAMP '2025-04-02'
)
SELECT product_id, sku, product_name, stock_qty, reorder_level, category
FROM products
WHERE category_id IS NOT NULL AND product_id <> ALL (FROM recent)
