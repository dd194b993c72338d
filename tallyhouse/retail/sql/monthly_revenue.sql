-- Orders, units and revenue of each month that earned anything.
SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT order_id) AS orders_placed,
       sum(quantity)::BIGINT AS items_sold, sum(quantity::BIGINT * unit_price) AS gross_revenue
FROM order_items
JOIN sales_orders USING (order_id)
WHERE lower(rtrim(status)) <> 'cancelled'
GROUP BY ALL
HAVING gross_revenue > 0
