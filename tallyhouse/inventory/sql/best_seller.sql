-- The known products among the groups of lines with the highest revenue.
WITH best AS (
    SELECT product_id, sum(quantity::BIGINT * unit_price) AS total_revenue
    FROM order_items
    GROUP BY product_id
    QUALIFY total_revenue = max(total_revenue) OVER ()
)
SELECT product_id, product_name, sku, total_revenue FROM best JOIN products USING (product_id)
