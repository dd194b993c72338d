-- Null or repeated keys of all twelve tables.
WITH keys (table_name, row_key) AS (
    SELECT 'people', person_id::VARCHAR FROM people
    UNION ALL SELECT 'accounts', account_no FROM accounts
    UNION ALL SELECT 'bank_transactions', txn_id FROM bank_transactions
    UNION ALL SELECT 'loans', loan_id FROM loans
    UNION ALL SELECT 'products', product_id FROM products
    UNION ALL SELECT 'sales_orders', order_id FROM sales_orders
    UNION ALL SELECT 'order_items', item_id FROM order_items
    UNION ALL SELECT 'purchase_orders', po_id FROM purchase_orders
    UNION ALL SELECT 'appointments', appt_id FROM appointments
    UNION ALL SELECT 'care_records', record_id FROM care_records
    UNION ALL SELECT 'requests', seq FROM requests
    UNION ALL SELECT 'row_changes', seq FROM row_changes
)
SELECT table_name, row_key, count(*) AS row_count
FROM keys
GROUP BY table_name, row_key
HAVING row_count > 1 OR row_key IS NULL
