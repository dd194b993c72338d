-- Active loans with instalments missed before 2025-07-01.
WITH instalments AS (
    SELECT loan_id, cust_id, unnest(emi_payments) AS emi
    FROM loans
    WHERE lower(rtrim(status)) = 'active'
)
SELECT loan_id, cust_id, count(*) AS missed_count,
       coalesce(sum(emi.amount), 0) AS missed_amount,
       (DATE '2025-07-01' - min(emi.due_date))::INTEGER AS days_past_due,
       (SELECT coalesce(sum(balance), 0) FROM accounts a
        WHERE a.cust_id = i.cust_id AND lower(rtrim(a.status)) = 'active') AS deposits
FROM instalments i
WHERE lower(rtrim(emi.status)) IN ('due', 'overdue') AND emi.due_date < DATE '2025-07-01'
GROUP BY loan_id, cust_id
