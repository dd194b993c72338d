-- Revenue classes by the running share, in whole cents. A negative total turns all signs.
WITH sold AS (
    SELECT product_id, sku, product_name, sum(quantity::BIGINT * unit_price) AS revenue
    FROM order_items
    JOIN products USING (product_id)
    GROUP BY ALL
), cents AS (
    SELECT *, (revenue * 100)::HUGEINT * sign(sum(revenue) OVER ()) AS own FROM sold
), shares AS (
    SELECT *, sum(own) OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS reached,
           nullif(sum(own) OVER (), 0) AS whole
    FROM cents
)
SELECT product_id, sku, product_name, revenue,
       (sign(own) * ((20000 * abs(own) + whole) // (2 * whole)) * 0.01)::DECIMAL(38, 2) AS rev_pct,
       (sign(reached) * ((20000 * abs(reached) + whole) // (2 * whole)) * 0.01)::DECIMAL(38, 2)
           AS cum_pct,
       CASE WHEN 100 * reached <= 80 * whole THEN 'A - High Value'
            WHEN 100 * reached <= 95 * whole THEN 'B - Medium Value'
            WHEN whole IS NOT NULL THEN 'C - Low Value' END AS abc_class
FROM shares
