-- Stock after the restock requests.
WITH deliveries AS (SELECT DISTINCT * FROM requests WHERE lower(rtrim(kind)) = 'restock')
SELECT product_id, stock_qty AS old_stock, coalesce(sum(quantity), 0)::BIGINT AS delivered,
       stock_qty + delivered AS stock_qty
FROM products
LEFT JOIN deliveries USING (product_id)
GROUP BY product_id, stock_qty
