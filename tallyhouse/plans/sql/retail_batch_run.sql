-- Each order after deliveries, the discount, payments, the purge and the new orders.
WITH RECURSIVE calls AS (
    SELECT DISTINCT * REPLACE (lower(rtrim(kind)) AS kind) FROM requests
), stored AS (
    SELECT order_id, customer_id, total_amount, order_date, payments,
           if(order_id IN (SELECT order_id FROM calls WHERE kind = 'mark_delivered'),
              'delivered', status) AS status,
           (SELECT count(*) FROM order_items i WHERE i.order_id = o.order_id) AS line_count,
           coalesce(len([p FOR p IN payments IF lower(rtrim(p.status)) = 'pending']), 0) AS pending
    FROM sales_orders o
), queue AS (
    SELECT seq, person_id, product_id, quantity,
           quantity::BIGINT * if(category_id = 3, round(selling_price * 0.9, 2), selling_price) AS total,
           row_number() OVER (PARTITION BY product_id ORDER BY seq) AS turn
    FROM calls
    JOIN products USING (product_id)
    JOIN people USING (person_id)
    WHERE kind = 'place_order' AND abs(total) < 100000000
), walk (product_id, turn, stock) AS (
    SELECT product_id, 1::BIGINT, stock_qty::BIGINT FROM products
    UNION ALL
    SELECT product_id, turn + 1, if(stock >= quantity, stock - quantity, stock)
    FROM walk
    JOIN queue USING (product_id, turn)
)
SELECT order_id, customer_id, status, total_amount, line_count,
       if(order_id IN (SELECT order_id FROM calls WHERE kind = 'complete_payment'), 0, pending)
           AS pending_payments
FROM stored
WHERE (lower(rtrim(status)) = 'cancelled' AND order_date < TIMESTAMP '2025-06-01'
       AND line_count = 0 AND coalesce(len(payments), 0) = 0) IS NOT TRUE
UNION ALL
SELECT (SELECT coalesce(max(order_id), 0) FROM sales_orders) + row_number() OVER (ORDER BY seq),
       person_id, 'confirmed', total::DECIMAL(12, 2), 1, 0
FROM queue
JOIN walk USING (product_id, turn)
WHERE stock >= quantity
