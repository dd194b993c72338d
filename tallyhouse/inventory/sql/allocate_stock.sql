-- The lines of pending orders, walking every product's queue one line at a time.
WITH RECURSIVE queue AS (
    SELECT item_id, product_id, quantity,
           row_number() OVER (PARTITION BY product_id ORDER BY order_date NULLS FIRST, item_id)
               AS turn
    FROM order_items
    JOIN sales_orders USING (order_id)
    WHERE lower(rtrim(status)) = 'pending'
), walk (product_id, turn, stock) AS (
    SELECT product_id, 1::BIGINT, stock_qty::BIGINT FROM products
    UNION ALL
    SELECT product_id, turn + 1, if(stock >= quantity, stock - quantity, stock)
    FROM walk
    JOIN queue USING (product_id, turn)
)
SELECT item_id, product_id, quantity, (stock >= quantity) IS TRUE AS accepted,
       stock AS stock_before, if(accepted, stock - quantity, stock) AS stock_after
FROM queue
LEFT JOIN walk USING (product_id, turn)
