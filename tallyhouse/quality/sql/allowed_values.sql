-- Codes outside their lists and ratings outside their range.
WITH checked (table_name, column_name, row_key, value, allowed) AS (
    SELECT 'people', 'kyc_status', person_id::VARCHAR, kyc_status,
           ['pending', 'verified', 'rejected'] FROM people
    UNION ALL
    SELECT 'people', 'gender', person_id, gender, ['male', 'female', 'other'] FROM people
    UNION ALL
    SELECT 'accounts', 'status', account_no, status,
           ['active', 'inactive', 'frozen', 'closed'] FROM accounts
    UNION ALL
    SELECT 'bank_transactions', 'txn_type', txn_id, txn_type,
           ['deposit', 'withdrawal', 'transfer_in', 'transfer_out', 'interest']
    FROM bank_transactions
    UNION ALL
    SELECT 'loans', 'loan_type', loan_id, loan_type,
           ['home', 'personal', 'vehicle', 'education'] FROM loans
    UNION ALL
    SELECT 'loans', 'status', loan_id, status, ['active', 'closed', 'defaulted'] FROM loans
    UNION ALL
    SELECT 'loans', 'emi_payments.status', loan_id, unnest(emi_payments).status,
           ['paid', 'due', 'overdue'] FROM loans
    UNION ALL
    SELECT 'sales_orders', 'status', order_id, status,
           ['pending', 'confirmed', 'shipped', 'delivered', 'cancelled', 'fulfilled', 'partial']
    FROM sales_orders
    UNION ALL
    SELECT 'sales_orders', 'payments.pay_method', order_id, unnest(payments).pay_method,
           ['credit_card', 'debit_card', 'upi', 'cod', 'netbanking'] FROM sales_orders
    UNION ALL
    SELECT 'sales_orders', 'payments.status', order_id, unnest(payments).status,
           ['pending', 'completed', 'failed', 'refunded'] FROM sales_orders
    UNION ALL
    SELECT 'order_items', 'review.rating', item_id, review.rating,
           ['1', '2', '3', '4', '5'] FROM order_items
    UNION ALL
    SELECT 'purchase_orders', 'status', po_id, status,
           ['draft', 'sent', 'received', 'cancelled'] FROM purchase_orders
    UNION ALL
    SELECT 'appointments', 'status', appt_id, status,
           ['scheduled', 'completed', 'cancelled'] FROM appointments
    UNION ALL
    SELECT 'care_records', 'severity', record_id, severity,
           ['mild', 'moderate', 'severe'] FROM care_records
    UNION ALL
    SELECT 'care_records', 'payment_status', record_id, payment_status,
           ['unpaid', 'paid', 'partial'] FROM care_records
)
SELECT DISTINCT table_name, column_name, row_key, value AS bad_value
FROM checked
WHERE NOT list_contains(allowed, lower(rtrim(value)))
