-- Order lines with their customer and categorised product.
SELECT item_id, order_id, full_name AS customer_name, product_name, category, quantity, unit_price,
       (quantity::BIGINT * unit_price)::DECIMAL(38, 2) AS line_total, status, order_date
FROM order_items
JOIN sales_orders USING (order_id)
JOIN products USING (product_id)
JOIN people ON person_id = customer_id
WHERE category_id IS NOT NULL
