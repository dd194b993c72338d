-- Prices after category 1 has been reset to cost plus 78 percent.
SELECT product_id, selling_price AS old_price,
       if(category_id = 1, cost_price * 1.78, selling_price)::DECIMAL(12, 2) AS selling_price,
       (category_id = 1) IS TRUE AS updated
FROM products
