-- Prices after ten percent has been taken off category 3.
SELECT product_id, selling_price AS old_price,
       if(category_id = 3, selling_price * 0.90, selling_price)::DECIMAL(10, 2) AS selling_price,
       (category_id = 3) IS TRUE AS updated
FROM products
