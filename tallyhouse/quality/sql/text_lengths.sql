-- Text that is longer than its declared size.
WITH checked (table_name, column_name, row_key, value, max_length) AS (
    SELECT 'people', 'full_name', person_id::VARCHAR, full_name, 100 FROM people
    UNION ALL SELECT 'people', 'email', person_id, email, 100 FROM people
    UNION ALL SELECT 'people', 'phone', person_id, phone, 15 FROM people
    UNION ALL SELECT 'people', 'pan_number', person_id, pan_number, 10 FROM people
    UNION ALL SELECT 'people', 'blood_group', person_id, blood_group, 5 FROM people
    UNION ALL SELECT 'accounts', 'account_no', account_no, account_no, 20 FROM accounts
    UNION ALL SELECT 'bank_transactions', 'txn_id', txn_id, txn_id, 30 FROM bank_transactions
    UNION ALL SELECT 'bank_transactions', 'description', txn_id, description, 200
              FROM bank_transactions
    UNION ALL SELECT 'products', 'sku', product_id, sku, 30 FROM products
    UNION ALL SELECT 'products', 'product_name', product_id, product_name, 150 FROM products
    UNION ALL SELECT 'products', 'unit', product_id, unit, 20 FROM products
    UNION ALL SELECT 'purchase_orders', 'supplier_name', po_id, supplier_name, 150
              FROM purchase_orders
    UNION ALL SELECT 'purchase_orders', 'supplier_city', po_id, supplier_city, 50
              FROM purchase_orders
    UNION ALL SELECT 'care_records', 'icd_code', record_id, icd_code, 10 FROM care_records
    UNION ALL SELECT 'care_records', 'dosage', record_id, dosage, 50 FROM care_records
    UNION ALL SELECT 'care_records', 'test_name', record_id, test_name, 100 FROM care_records
)
SELECT DISTINCT table_name, column_name, row_key, length(value)::INTEGER AS text_length, max_length
FROM checked
WHERE length(value) > max_length
