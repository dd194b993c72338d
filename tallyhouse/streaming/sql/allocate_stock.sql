-- The decisions once all demands have arrived in order.
WITH RECURSIVE queue AS (
    SELECT seq, product_id, quantity, row_number() OVER (PARTITION BY product_id ORDER BY seq) AS turn
    FROM (SELECT DISTINCT * FROM requests WHERE lower(rtrim(kind)) = 'place_order')
), walk (product_id, turn, stock) AS (
    SELECT product_id, 1::BIGINT, stock_qty::BIGINT FROM products
    UNION ALL
    SELECT product_id, turn + 1, if(stock >= quantity, stock - quantity, stock)
    FROM walk
    JOIN queue USING (product_id, turn)
)
SELECT seq, product_id, (stock >= quantity) IS TRUE AS accepted, stock AS stock_before,
       if(accepted, stock - quantity, stock) AS stock_after
FROM queue
LEFT JOIN walk USING (product_id, turn)
