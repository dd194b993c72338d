-- The number of rows of each flat table.
WITH kinds AS (
    SELECT lower(rtrim(kind)) AS kind FROM care_records
), counts (table_name, row_count) AS (
    SELECT 'people', count(*) FROM (SELECT DISTINCT * FROM people)
    UNION ALL SELECT 'accounts', count(*) FROM (SELECT DISTINCT * FROM accounts)
    UNION ALL SELECT 'bank_transactions', count(*) FROM (SELECT DISTINCT * FROM bank_transactions)
    UNION ALL SELECT 'loans', count(*) FROM (SELECT DISTINCT * FROM loans)
    UNION ALL SELECT 'products', count(*) FROM (SELECT DISTINCT * FROM products)
    UNION ALL SELECT 'sales_orders', count(*) FROM (SELECT DISTINCT * FROM sales_orders)
    UNION ALL SELECT 'order_items', count(*) FROM (SELECT DISTINCT * FROM order_items)
    UNION ALL SELECT 'purchase_orders', count(*) FROM (SELECT DISTINCT * FROM purchase_orders)
    UNION ALL SELECT 'appointments', count(*) FROM (SELECT DISTINCT * FROM appointments)
    UNION ALL SELECT 'emi_payments', sum(len(emi_payments)) FROM loans
    UNION ALL SELECT 'payments', sum(len(payments)) FROM sales_orders
    UNION ALL SELECT 'po_items', sum(len(po_items)) FROM purchase_orders
    UNION ALL SELECT 'reviews', count(review) FROM order_items
    UNION ALL SELECT 'diagnoses', count(*) FROM kinds WHERE kind = 'diagnosis'
    UNION ALL SELECT 'prescriptions', count(*) FROM kinds WHERE kind = 'prescription'
    UNION ALL SELECT 'lab_tests', count(*) FROM kinds WHERE kind = 'lab_test'
    UNION ALL SELECT 'bills', count(*) FROM kinds WHERE kind = 'bill'
    UNION ALL SELECT 'account_types', count(DISTINCT type_id) FROM accounts
    UNION ALL SELECT 'categories', count(DISTINCT category_id) FROM products
    UNION ALL SELECT 'suppliers', count(DISTINCT supplier_id) FROM purchase_orders
    UNION ALL SELECT 'doctors', count(DISTINCT doctor_id) FROM appointments
)
SELECT table_name, coalesce(row_count, 0)::BIGINT AS row_count FROM counts
