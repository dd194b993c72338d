-- Non-null values that their parent table doesn't have.
WITH children (table_name, column_name, row_key, value, parent) AS (
    SELECT 'accounts', 'cust_id', account_no, cust_id::VARCHAR, 'person' FROM accounts
    UNION ALL SELECT 'loans', 'cust_id', loan_id, cust_id, 'person' FROM loans
    UNION ALL SELECT 'bank_transactions', 'account_no', txn_id, account_no, 'account'
              FROM bank_transactions
    UNION ALL SELECT 'sales_orders', 'customer_id', order_id, customer_id, 'person' FROM sales_orders
    UNION ALL SELECT 'order_items', 'order_id', item_id, order_id, 'order' FROM order_items
    UNION ALL SELECT 'order_items', 'product_id', item_id, product_id, 'product' FROM order_items
    UNION ALL SELECT 'purchase_orders', 'po_items.sku', po_id, unnest(po_items).sku, 'sku'
              FROM purchase_orders
    UNION ALL SELECT 'appointments', 'patient_id', appt_id, patient_id, 'person' FROM appointments
    UNION ALL SELECT 'care_records', 'patient_id', record_id, patient_id, 'person' FROM care_records
    UNION ALL SELECT 'care_records', 'appt_id', record_id, appt_id, 'visit' FROM care_records
    UNION ALL SELECT 'care_records', 'medicine_id', record_id, medicine_id, 'product'
              FROM care_records
), parents (parent, value) AS (
    SELECT 'account', account_no FROM accounts
    UNION ALL SELECT 'person', person_id FROM people
    UNION ALL SELECT 'order', order_id FROM sales_orders
    UNION ALL SELECT 'product', product_id FROM products
    UNION ALL SELECT 'sku', sku FROM products
    UNION ALL SELECT 'visit', appt_id FROM appointments
)
SELECT DISTINCT table_name, column_name, row_key, value AS missing_value
FROM children
ANTI JOIN parents USING (parent, value)
WHERE value IS NOT NULL
