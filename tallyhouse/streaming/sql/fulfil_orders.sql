-- The reorder alerts once all fulfil_order requests have arrived in order.
WITH RECURSIVE queue AS (
    SELECT seq, item_id, product_id, quantity,
           row_number() OVER (PARTITION BY product_id ORDER BY seq, item_id) AS turn
    FROM (SELECT DISTINCT seq, order_id FROM requests WHERE lower(rtrim(kind)) = 'fulfil_order')
    JOIN order_items USING (order_id)
), walk (product_id, level, turn, stock) AS (
    SELECT product_id, reorder_level::BIGINT, 1::BIGINT, stock_qty::BIGINT FROM products
    UNION ALL
    SELECT product_id, level, turn + 1, if(stock >= quantity, stock - quantity, stock)
    FROM walk
    JOIN queue USING (product_id, turn)
)
SELECT seq, item_id, product_id, stock - quantity AS stock_at_trigger, 3 * level AS reorder_qty
FROM queue
JOIN walk USING (product_id, turn)
WHERE stock >= quantity AND stock > level AND stock - quantity <= level
