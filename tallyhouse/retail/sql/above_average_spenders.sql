-- Customers whose largest order is above the exact mean of all orders.
SELECT customer_id, full_name, email
FROM sales_orders
JOIN people ON person_id = customer_id
GROUP BY customer_id, full_name, email
HAVING max(total_amount) * (SELECT count(total_amount) FROM sales_orders)
       > (SELECT sum(total_amount) FROM sales_orders)
