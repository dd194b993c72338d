-- Each product after the markup and the fulfilment of the requested orders.
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT product_id, quantity,
           row_number() OVER (PARTITION BY product_id ORDER BY seq, item_id) AS turn
    FROM (SELECT DISTINCT seq, order_id FROM requests WHERE lower(rtrim(kind)) = 'fulfil_order')
    JOIN order_items USING (order_id)
), walk (product_id, level, turn, stock, movements, alerts) AS (
    SELECT product_id, reorder_level, 1::BIGINT, stock_qty::BIGINT, 0::BIGINT, 0::BIGINT
    FROM products
    UNION ALL
    SELECT product_id, level, turn + 1, if(stock >= quantity, stock - quantity, stock) AS remaining,
           movements + if(stock >= quantity, 1, 0),
           alerts + if(stock > level AND remaining <= level, 1, 0)
    FROM walk
    JOIN queue USING (product_id, turn)
)
SELECT product_id,
       if(category_id = 1, cost_price * 1.78, selling_price)::DECIMAL(12, 2) AS selling_price,
       stock AS stock_qty, movements, alerts,
       CASE WHEN stock = 0 THEN 'OUT OF STOCK' WHEN stock <= level THEN 'LOW STOCK'
            WHEN stock >= 0.9 * max_stock THEN 'OVERSTOCKED' ELSE 'NORMAL' END AS stock_status
FROM products
JOIN walk USING (product_id)
QUALIFY turn = max(turn) OVER (PARTITION BY product_id)
