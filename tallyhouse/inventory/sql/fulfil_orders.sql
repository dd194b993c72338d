-- The outcome of each fulfil_order request, walking every product's queue one line at a time.
WITH RECURSIVE wanted AS (
    SELECT DISTINCT seq, order_id
    FROM requests
    WHERE lower(rtrim(kind)) = 'fulfil_order' AND order_id IS NOT NULL
), queue AS (
    SELECT seq, item_id, product_id, quantity,
           row_number() OVER (PARTITION BY product_id ORDER BY seq, item_id) AS turn
    FROM wanted
    JOIN order_items USING (order_id)
), walk (product_id, turn, stock) AS (
    SELECT product_id, 1::BIGINT, stock_qty::BIGINT FROM products
    UNION ALL
    SELECT product_id, turn + 1, if(stock >= quantity, stock - quantity, stock)
    FROM walk
    JOIN queue USING (product_id, turn)
), lines AS (
    SELECT seq, item_id, (stock >= quantity) IS TRUE AS served,
           concat('LOW STOCK: product_id=', product_id, ' ') AS shortage
    FROM queue
    LEFT JOIN walk USING (product_id, turn)
)
SELECT seq, order_id, count(*) FILTER (served) AS lines_served,
       count(*) FILTER (NOT served) AS lines_short,
       if(lines_short = 0, 'fulfilled', 'partial') AS status,
       if(lines_short = 0, 'SUCCESS: SO #' || order_id || ' fully fulfilled',
          'PARTIAL: ' || left(string_agg(shortage, '' ORDER BY item_id) FILTER (NOT served), 200))
           AS message
FROM wanted
LEFT JOIN lines USING (seq)
GROUP BY seq, order_id
