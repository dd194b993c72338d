-- Each stocked product's last sale and its days of cover on 2025-07-01.
WITH sales AS (
    SELECT product_id, quantity, order_date
    FROM order_items
    JOIN sales_orders USING (order_id)
    WHERE lower(rtrim(status)) <> 'cancelled' AND order_date < TIMESTAMP '2025-07-01'
)
SELECT product_id, max(order_date) AS last_sold_at,
       coalesce(sum(quantity) FILTER (order_date >= TIMESTAMP '2025-04-02'), 0)::BIGINT
           AS recent_units,
       if(recent_units > 0, 90 * stock_qty::BIGINT // recent_units, NULL) AS days_of_cover,
       (stock_qty::BIGINT * cost_price)::DECIMAL(38, 2) AS inventory_value
FROM products
LEFT JOIN sales USING (product_id)
WHERE stock_qty > 0
GROUP BY product_id, stock_qty, cost_price
