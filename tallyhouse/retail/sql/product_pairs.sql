-- Pairs of products that share at least three baskets, by a self-join.
WITH members AS (
    SELECT DISTINCT order_id, product_id
    FROM order_items
    JOIN sales_orders USING (order_id)
    WHERE lower(rtrim(status)) <> 'cancelled' AND product_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM members
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM counted a
JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5
HAVING together >= 3
