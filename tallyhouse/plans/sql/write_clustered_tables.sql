-- Rows, lookup values and the largest group of each clustered table.
WITH stored (table_name, month, value) AS (
    SELECT 'bank_transactions', strftime(txn_date, '%Y-%m'), account_no
    FROM (SELECT DISTINCT * FROM bank_transactions)
    UNION ALL SELECT 'loans', NULL, cust_id FROM loans
    UNION ALL SELECT 'sales_orders', NULL, customer_id FROM sales_orders
    UNION ALL SELECT 'order_items', NULL, product_id FROM order_items
    UNION ALL SELECT 'products', NULL, category_id FROM products
    UNION ALL SELECT 'appointments', NULL, patient_id FROM appointments
), sizes AS (
    SELECT table_name, month, value, count(*) AS size FROM stored GROUP BY ALL
    UNION ALL
    SELECT unnest(['loans', 'sales_orders', 'order_items', 'products', 'appointments']), NULL, NULL, 0
)
SELECT table_name, month, sum(size)::BIGINT AS row_count, count(value) AS lookup_values,
       max(if(value IS NULL, 0, size)) AS largest_group
FROM sizes
GROUP BY ALL
