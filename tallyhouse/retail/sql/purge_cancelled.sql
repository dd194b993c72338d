-- The fate of each cancelled order from before 2025-06-01.
SELECT order_id, count(item_id) AS line_count, coalesce(len(payments), 0) AS payment_count,
       if(line_count + payment_count = 0, 'deleted', 'blocked') AS outcome
FROM sales_orders
LEFT JOIN order_items USING (order_id)
WHERE lower(rtrim(status)) = 'cancelled' AND order_date < TIMESTAMP '2025-06-01'
GROUP BY order_id, payments
