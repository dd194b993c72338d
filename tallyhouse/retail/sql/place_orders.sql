-- The outcome of each place_order request, walking every product's queue one request at a time.
WITH RECURSIVE queue AS (
    SELECT seq, product_id, quantity, stock_qty, selling_price * quantity::BIGINT AS total,
           (person_id IN (SELECT person_id FROM people) AND abs(total) < 100000000) IS TRUE AS valid,
           row_number() OVER (PARTITION BY product_id ORDER BY seq) AS turn
    FROM (SELECT DISTINCT * FROM requests WHERE lower(rtrim(kind)) = 'place_order')
    LEFT JOIN products USING (product_id)
), walk (product_id, turn, message, stock) AS (
    SELECT product_id, 0::BIGINT, '', stock_qty::BIGINT FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.product_id, q.turn,
           CASE WHEN stock IS NULL THEN 'ERROR: Product not found'
                WHEN stock < quantity THEN 'ERROR: Not enough stock'
                WHEN NOT valid THEN 'ERROR: Invalid request'
                ELSE 'SUCCESS: Order placed' END AS answer,
           if(answer ^@ 'SUCCESS', stock - quantity, stock)
    FROM walk w
    JOIN queue q ON q.product_id IS NOT DISTINCT FROM w.product_id AND q.turn = w.turn + 1
), decided AS (
    SELECT seq, message, total, stock, message ^@ 'SUCCESS' AS placed
    FROM walk w
    JOIN queue q ON q.product_id IS NOT DISTINCT FROM w.product_id AND q.turn = w.turn
)
SELECT seq, message,
       if(placed, (SELECT coalesce(max(order_id), 0) FROM sales_orders)
                  + row_number() OVER (PARTITION BY placed ORDER BY seq), 0) AS order_id,
       if(placed, total, NULL)::DECIMAL(12, 2) AS total_amount, stock AS stock_after
FROM decided
