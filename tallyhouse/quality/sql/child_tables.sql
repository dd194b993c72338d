-- Violations in the nested and inlined tables.
WITH paid AS (
    SELECT order_id, unnest(payments) AS payment FROM sales_orders
), keys (table_name, column_name, id, parent) AS (
    SELECT 'emi_payments', 'emi_id', unnest(emi_payments).emi_id, loan_id FROM loans
    UNION ALL SELECT 'payments', 'payment_id', payment.payment_id, order_id FROM paid
    UNION ALL SELECT 'po_items', 'po_item_id', unnest(po_items).po_item_id, po_id FROM purchase_orders
    UNION ALL SELECT 'reviews', 'review_id', review.review_id, item_id FROM order_items WHERE review IS NOT NULL
), named (table_name, column_name, id, name, size) AS (
    SELECT 'account_types', 'account_type', type_id, first(account_type ORDER BY account_no), 50
    FROM accounts GROUP BY type_id
    UNION ALL
    SELECT 'categories', 'category', category_id, first(category ORDER BY product_id), 50
    FROM products WHERE category_id IS NOT NULL GROUP BY category_id
    UNION ALL
    SELECT 'doctors', 'department', doctor_id, first(department ORDER BY appt_id), 100
    FROM appointments GROUP BY doctor_id
)
SELECT table_name, column_name, id::VARCHAR AS row_key, parent::VARCHAR AS parent_key, 'primary_key' AS rule
FROM keys QUALIFY count(*) OVER (PARTITION BY table_name, id) > 1 OR id IS NULL
UNION SELECT 'payments', 'amount', payment.payment_id, order_id, 'required' FROM paid WHERE payment.amount IS NULL
UNION SELECT 'payments', 'pay_method', payment.payment_id, order_id, 'required'
      FROM paid WHERE payment.pay_method IS NULL
UNION SELECT 'reviews', 'product_id', review.review_id, item_id, 'required'
      FROM order_items WHERE review IS NOT NULL AND product_id IS NULL
UNION SELECT table_name, column_name, id, NULL, 'required'
      FROM named WHERE table_name = 'categories' AND name IS NULL
UNION SELECT table_name, column_name, id, NULL, 'length' FROM named WHERE length(name) > size
