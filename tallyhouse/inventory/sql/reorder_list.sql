-- Products at or below their reorder level.
SELECT product_id, sku, product_name, stock_qty, reorder_level,
       reorder_level::BIGINT - stock_qty AS units_to_reorder
FROM products
WHERE units_to_reorder >= 0
