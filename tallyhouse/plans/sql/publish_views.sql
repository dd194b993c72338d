-- The number of rows and the control total of each view.
WITH totals (view_name, row_count, total) AS (
    SELECT 'vw_account_dashboard', count(DISTINCT account_no), count(DISTINCT txn_id)
    FROM accounts
    JOIN people ON person_id = cust_id
    LEFT JOIN bank_transactions USING (account_no)
    UNION ALL
    SELECT 'vw_order_details', count(*), sum(quantity::BIGINT * unit_price)
    FROM order_items
    JOIN sales_orders USING (order_id)
    JOIN products USING (product_id)
    JOIN people ON person_id = customer_id
    WHERE category_id IS NOT NULL
    UNION ALL
    SELECT 'vw_patient_summary', count(DISTINCT person_id), count(appt_id)
    FROM people
    LEFT JOIN appointments ON patient_id = person_id
    UNION ALL
    SELECT 'vw_stock_status', count(*), sum(stock_qty::BIGINT * cost_price)
    FROM products
    WHERE category_id IS NOT NULL
)
SELECT view_name, row_count, coalesce(total, 0)::DECIMAL(38, 2) AS control_total FROM totals
