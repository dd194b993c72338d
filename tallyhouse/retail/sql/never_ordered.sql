-- Products that are on no order line.
SELECT product_id, product_name, selling_price AS price
FROM products
ANTI JOIN order_items USING (product_id)
