-- Cost, revenue, profit and margin per product, each summed line by line.
WITH sold AS (
    SELECT product_id, sku, product_name, category, sum(quantity)::BIGINT AS units_sold,
           sum(quantity::BIGINT * cost_price) AS total_cost, sum(quantity::BIGINT * unit_price) AS total_revenue,
           sum(quantity::BIGINT * unit_price - quantity::BIGINT * cost_price) AS gross_profit
    FROM order_items
    JOIN products USING (product_id)
    SEMI JOIN (FROM sales_orders WHERE lower(rtrim(status)) = 'fulfilled') USING (order_id)
    WHERE category_id IS NOT NULL
    GROUP BY ALL
), cents AS (
    SELECT *, (gross_profit * 100)::HUGEINT AS n, nullif(total_revenue * 100, 0)::HUGEINT AS d
    FROM sold
)
SELECT * EXCLUDE (n, d),
       (sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) * 0.01)::DECIMAL(38, 2)
           AS margin_pct
FROM cents
