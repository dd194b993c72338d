-- The whole and the rounded mean rating of every categorised product.
WITH rated AS (
    SELECT product_id, product_name, category, selling_price AS price, stock_qty,
           sum(review.rating) AS stars, count(review.rating) AS n, count(review) AS reviews
    FROM products
    LEFT JOIN order_items USING (product_id)
    WHERE category_id IS NOT NULL
    GROUP BY ALL
)
SELECT product_id, product_name, category, price, stock_qty,
       (stars // n)::INTEGER AS avg_rating,
       (sign(stars) * ((200 * abs(stars) + n) // (2 * n)) * 0.01)::DECIMAL(10, 2) AS mean_rating,
       reviews AS total_reviews
FROM rated
